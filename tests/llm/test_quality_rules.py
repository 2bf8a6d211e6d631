"""Rule measures against plain Python, and verdicts on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter
from dataclasses import replace

from pyspark.sql import functions as F

from stormlens.llm import quality_rules as rules

PROSE = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)} runs" for i in range(60)).replace("word", "w")
TEXTS = [
    PROSE, PROSE + " more", PROSE.upper() + "!!", " | ".join(PROSE.split()), "a b c d e f g h i " * 30, "same line\n" * 30 + PROSE,
    "short", "", None, " \n\t ", "ÉTÉ é x \x0b y", "one two three four five six seven eight one two three four five six seven eight",
]


def slow_measures(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    repeated = {j for i in range(len(words) - 7) if runs[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def table(spark, texts):
    return spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")


def test_measures_match_plain_counting(spark):
    got = rules.measure(table(spark, TEXTS), "text", {"doc_id": F.col("doc_id")}).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert {r.doc_id: tuple(r[n] for n in names) for r in got} == {i: slow_measures(t) for i, t in enumerate(TEXTS)}


def test_good_texts_stay_and_columns_are_kept(spark):
    good = [PROSE.replace("runs", f"r{chr(97 + i)}ns") for i in range(20)]
    bad = [" | ".join(t.split()) for t in good[:4]] + [t.upper() for t in good[:4]]
    docs = table(spark, [*good, *bad, "short", "", None])
    kept = rules.keep_good(docs, "text")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == list(range(20))
    assert rules.keep_good(docs.limit(0), "text").count() == 0


def test_clean_texts_in_scripts_without_case_or_spaces_stay(spark):
    rng = random.Random(4)
    letters = {"arabic": "ابتثجحدرسشعفقكلمنهوي", "hindi": "कि खा गु चे जो तं दी नि पा मे".split(), "korean": "가나다라마바사아자차"}
    spaced = [" ".join("".join(rng.choices(x, k=4)) for _ in range(60)) + "." for x in letters.values() for _ in range(5)]
    unspaced = {"chinese": "天地人大小山水火木金土日月年中国学生文字", "thai": "กขคงจชดตนบปมยรลวสหอา"}
    solid = ["".join("".join(rng.choices(x, k=15)) + "。" for _ in range(12)) + " 5%!" for x in unspaced.values() for _ in range(5)]
    docs = table(spark, [*spaced, *solid, *(PROSE.replace("runs", f"r{chr(97 + i)}ns") for i in range(20)), "天地人", *[PROSE.upper()] * 4])
    assert sorted(r.doc_id for r in rules.keep_good(docs, "text").collect()) == list(range(45))


def test_rules_that_agree_are_trusted_more(spark):
    measured = rules.measure(table(spark, [PROSE] * 50 + [PROSE.upper() + " !" * 60] * 10), "text", {})
    model = rules.fit(measured)
    named = dict(zip((r.name for r in model.rules), model.accuracies))
    assert named["shouts"] > 0.8 and all(0.5 <= a <= 0.99 for a in model.accuracies)


def test_a_rejection_can_be_outvoted(spark):
    """Repeated lines alone do not outweigh three rules that vote to keep a text."""
    likes = {"symbols": 0.02, "long_words": 10.0, "plain_letters": 0.1}
    own = tuple(replace(r, good=likes.get(r.name)) for r in rules.RULES)
    verses = [PROSE.replace("runs", f"r{chr(97 + i)}ns") + "\nla la la" * 3 for i in range(20)]
    measured = rules.measure(table(spark, verses), "text", {"doc_id": F.col("doc_id")})
    lines = next(r for r in own if r.name == "repeated_lines")
    found = measured.select(lines.vote().alias("vote"), (rules.fit(measured, own).probability() >= 0.5).alias("good"))
    assert [tuple(r) for r in found.distinct().collect()] == [(rules.REJECT, True)]


def test_estimate_ends_where_nothing_moves():
    votes = {(1, 1, 0, 0, 0, 1): 900, (-1, 1, 0, 0, 0, 0): 80, (1, -1, 0, 0, 0, 1): 20, (0, 0, -1, -1, 0, -1): 50}
    model = rules.estimate(votes, rules.RULES)
    again = rules.estimate({v: 10 * n for v, n in votes.items()}, rules.RULES)
    assert all(abs(a - b) < 0.1 for a, b in zip(model.accuracies, again.accuracies))


def test_no_python_runs_on_the_executors(spark):
    docs = table(spark, TEXTS)
    measured = rules.measure(docs, "text", {"doc_id": F.col("doc_id")})
    plan = measured.select(rules.fit(measured).probability())._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
