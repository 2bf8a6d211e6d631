"""Quality, toxicity and language models on invented texts they have not seen."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stormlens.llm import language_id, pu_quality, toxicity

def key() -> dict:
    return {"doc_id": F.col("doc_id")}


SYLLABLES = {
    "en": "the ing er th on an re he in ed nd ha at en es or", "de": "ein sch ich der und ung keit heit ge be ver zu auf ü ß",
    "es": "ción que os as ar ado la el mente ñ ez do ra ll", "fr": "eau eux le ou ai tion é è ment re que oi ç la",
}


def words(rng: random.Random, language: str, n: int) -> list[str]:
    parts = SYLLABLES[language].split()
    return ["".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(n)]


def prose(rng: random.Random, language: str = "en", n: int = 80) -> str:
    return " ".join(words(rng, language, rng.randint(n // 2, n))).capitalize() + "."


def test_quality_is_learned_without_bad_examples(spark):
    rng = random.Random(1)
    texts = [prose(rng) if i % 4 else "*** ".join(words(rng, "en", 60)) for i in range(600)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate([*texts, "", None])], "doc_id long, text string, score string")
    good = spark.createDataFrame([(i,) for i in range(0, 300) if i % 4], "doc_id long")
    model = pu_quality.fit(docs, "doc_id", "text", good)
    assert model.prior == pytest.approx(0.75, abs=0.1)
    scores = {r.doc_id: r.score for r in pu_quality.score(docs, "text", key(), model).collect()}
    assert len(scores) == 602 and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] >= 0.3) == bool(i % 4) for i in range(300, 600)]) > 0.97
    none = docs.limit(0)
    assert pu_quality.score(none, "text", key(), pu_quality.fit(none, "doc_id", "text", good)).count() == 0


INSULTS = ["blorfing", "zugnut", "quexhead"]  # invented insults
DISGUISED = ["bl0rfing", "z u g n u t", "quuuexhead"]


def test_disguised_insults_are_found(spark):
    rng = random.Random(2)

    def text(i: int, insults: list[str]) -> str:
        own = words(rng, "en", 60)
        if i % 5 == 0:
            own[10:10] = rng.sample(insults, 2)
        return " ".join(own)

    rows = [(i, text(i, INSULTS)) for i in range(500)] + [(i, text(i, DISGUISED)) for i in range(500, 700)] + [(700, ""), (701, None)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, evidence string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(500)] + [(3, None)], "doc_id long, toxic int")
    model = toxicity.fit(docs, "doc_id", "text", labels, "toxic")
    scores = {r.doc_id: r.score for r in toxicity.score(docs, "text", key(), model).collect()}
    assert np.mean([(scores[i] >= 0.5) == (i % 5 == 0) for i in range(500, 700)]) > 0.97
    assert scores[700] < 0.5 and scores[701] < 0.5
    none = docs.limit(0)
    assert toxicity.score(none, "text", key(), toxicity.fit(none, "doc_id", "text", labels, "toxic")).count() == 0


def restored_words(spark, disguised: str) -> set[str]:
    """Words that are read in ``disguised``, by the letters of a few sentences made up for the test."""
    docs = spark.createDataFrame([("you are a stupid idiot and what an ass, so that is a stupid idea",)] * 20, "text string")
    restorer = toxicity.Restorer(toxicity.letter_costs(toxicity.count_trigrams(docs, "text")))
    return {w.decode() for w in toxicity.word_features(restorer.restore(disguised.encode()))}


def test_every_mix_of_letters_and_signs_is_read(spark):
    assert restored_words(spark, f"id107, a$$; st{'u' * 90}pid") == {"idiot", "ass", "stupid"}
    assert "idiot" in restored_words(spark, "i d ! o t")
    assert restored_words(spark, "an idea!") == {"an", "idea"}


def test_spaced_letters_may_be_several_words(spark):
    assert {"a", "stupid", "idea"} <= restored_words(spark, "a s t u p i d idea")
    assert {"you", "idiot"} <= restored_words(spark, "y o u i d i o t")


def test_languages_of_two_families(spark):
    rng = random.Random(3)
    names = sorted(SYLLABLES)
    rows = [(i, prose(rng, names[i % 4]), names[i % 4]) for i in range(400)]
    odd = [(400, "12 34", "en"), (401, "", "en"), (402, None, "fr"), (403, "eau", None)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows + odd], "doc_id long, text string, lang string, language string")
    model = language_id.fit(docs.where("doc_id % 3 > 0"), "text", "lang", "doc_id")
    got = {r.doc_id: (r.language, r.score) for r in language_id.identify(docs, "text", key(), model).collect()}
    assert all(0 <= s <= 1 for _, s in got.values())
    assert np.mean([got[i][0] == lang for i, _, lang in rows if i % 3 == 0]) > 0.98
    assert [got[i][0] for i in (400, 401, 402)] == ["und"] * 3
    one = language_id.fit(docs.where("lang = 'es'"), "text", "lang", "doc_id")
    assert {r.language for r in language_id.identify(docs.limit(5), "text", key(), one).collect()} == {"es"}
    none = language_id.fit(docs.limit(0), "text", "lang", "doc_id")
    assert {r.language for r in language_id.identify(docs.limit(5), "text", key(), none).collect()} == {"und"}
