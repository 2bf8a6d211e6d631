"""The trie's coding and the model's probabilities against plain counting."""

from __future__ import annotations

import math
import random
import tempfile
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stormlens.llm import elias_fano, ngram_lm


@pytest.mark.parametrize("n,top", [(0, 10), (1, 1 << 63), (5, 5), (1000, 1 << 62), (70_000, 70_001), (300_000, 1 << 40)])
def test_coded_numbers_are_found_where_they_are(n, top):
    rng = np.random.default_rng(n)
    values = np.unique(rng.integers(0, top, n, np.uint64))
    folder = tempfile.mkdtemp(prefix="coded-") + "/values"
    elias_fano.write(folder, values)
    asked = np.concatenate([values, rng.integers(0, top, 1000, np.uint64), np.array([0, top, 2**64 - 1], np.uint64)])
    place = {v: i for i, v in enumerate(values.tolist())}
    assert elias_fano.EliasFano(folder).find(asked).tolist() == [place.get(v, -1) for v in asked.tolist()]


@pytest.mark.parametrize("n,top", [(1, 1 << 40), (5, 2), (70_000, 1000), (70_000, 1 << 40)])
def test_coded_numbers_are_read_by_place(n, top):
    rng = np.random.default_rng(n)
    values = np.sort(rng.integers(0, top, n, np.uint64))  # some repeat
    folder = tempfile.mkdtemp(prefix="coded-") + "/values"
    elias_fano.write(folder, values)
    places = rng.permutation(n)
    assert elias_fano.EliasFano(folder).at(places).tolist() == values[places].tolist()


def test_each_distinct_word_is_hashed_once(monkeypatch):
    hashed, digest = [], ngram_lm.xxhash.xxh64_intdigest
    monkeypatch.setattr(ngram_lm.xxhash, "xxh64_intdigest", lambda word: hashed.append(word) or digest(word))
    hashes, word, sizes = ngram_lm.tokenize([b" the rain\x0b and THE \n", None, b"", b"\t ", "the\rÉté\x1c".encode()])
    assert sorted(hashed) == sorted([b"", b"and", b"rain", b"the", "Été\x1c".encode()])
    name = {digest(w): w.decode() for w in set(hashed)}
    assert [name[h] for h in hashes[word].tolist()] == ["", "the", "rain", "and", "the", "", *[""] * 6, "", "the", "Été\x1c", ""]
    assert sizes.tolist() == [5, 1, 1, 1, 3] and (np.diff(hashes.astype(object)) > 0).all()


def check(spark, train: list, texts: list, order: int) -> None:
    schema = "doc_id long, text string, score string"
    table = lambda rows: spark.createDataFrame([(i, t, "clash") for i, t in enumerate(rows)], schema)
    model = ngram_lm.fit(table(train), "text", tempfile.mkdtemp(prefix="model-"), order)
    tokens = lambda t: [" ", *(t or "").lower().split(), " "]
    seen, contexts = Counter(), Counter()
    for t in map(tokens, train):
        for n in range(order):
            grams = [tuple(t[i - n : i + 1]) for i in range(max(n, 1), len(t))]
            seen.update(grams)
            contexts.update(g[:-1] for g in grams)
    total, distinct = contexts[()], sum(len(g) == 1 for g in seen)
    assert (model.n_tokens, model.n_distinct) == (total, distinct)

    def after(context: tuple, word: str) -> float:
        if not context:
            return (seen[word,] + 1) / (total + distinct + 1)
        shorter = after(context[1:], word)
        return (seen[*context, word] + ngram_lm.SMOOTHING * shorter) / (contexts[context] + ngram_lm.SMOOTHING)

    for r in ngram_lm.score(table(texts), "text", {"doc_id": F.col("doc_id")}, model).collect():
        own = tokens(texts[r.doc_id])
        assert (r.n_tokens, r.n_known) == (len(own) - 1, sum(seen[w,] > 0 for w in own[1:]))
        assert r.base_score == pytest.approx(sum(math.log10(after((), w)) for w in own[1:]))
        exact = sum(math.log10(after(tuple(own[max(i - order + 1, 0) : i]), own[i])) for i in range(1, len(own)))
        # Each level adds the rounding of its own value and of the weight it is built on.
        assert abs(r.score - exact) <= ngram_lm.STEP * (order - 1) * len(own) + 1e-9


def texts(n: int) -> list:
    rng = random.Random(n)
    return [" ".join(rng.choices("the storm hit Été coast and THE rain fell".split(), k=rng.randrange(30))) for _ in range(n)]


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_match_plain_counting(spark, order):
    check(spark, [*texts(40), "", None], [*texts(20), "unseen words", "the unseen storm", "", None], order)


def test_small_segments_give_the_same(spark, monkeypatch):
    train = texts(60)
    table = spark.createDataFrame([(t,) for t in train], "text string")
    model = lambda: ngram_lm.fit(table, "text", tempfile.mkdtemp(prefix="model-"))
    asked = [t.encode() for t in texts(30)]
    whole = model()
    monkeypatch.setattr(ngram_lm, "SEGMENT_TOKENS", 50)
    monkeypatch.setattr(ngram_lm, "OPEN_SEGMENTS", 2)
    cut = model()
    # Frequent words have successors in several segments.
    assert all(len(level.parents) > 3 for level in cut.levels[1:]) and len(cut.levels[1].cut) < len(cut.levels[1].parents)
    for one, other in zip(whole.score(asked), cut.score(asked)):
        assert one.tolist() == other.tolist()
    assert all(len(level.opened) <= 2 for level in cut.levels)


def test_a_very_long_text(spark):
    long = " ".join(f"w{i % 977}" for i in range(300_000))
    check(spark, [long, "w1 w2"], [long, "w1 w2 w3"], 3)


def test_nothing_to_learn_from(spark):
    check(spark, [], ["some text", None], 3)
