"""Repeated passages against a count of all windows. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stormlens.llm import repeated_passages
from stormlens.llm.suffix_sort import common_length, sort_strings


def random_strings(count: int, letters: bytes, most: int, seed: int) -> list[bytes]:
    rng = random.Random(seed)
    made = [bytes(rng.choices(letters, k=rng.randrange(most))) for _ in range(count)]
    return made + [rng.choice(made) + bytes(rng.choices(letters, k=rng.randrange(4))) for _ in range(count)] + made[:3]


@pytest.mark.parametrize("letters,most", [(b"ab", 60), (b"\x00a", 40), (b"abcdefgh", 200), (b"a", 30)])
def test_strings_are_sorted_with_what_they_share(letters, most):
    strings = random_strings(80, letters, most, most)
    order, shared = sort_strings(strings)
    got = [strings[i] for i in order]
    assert got == sorted(strings) and sorted(order.tolist()) == list(range(len(strings)))
    assert shared.tolist() == [0, *(common_length(a, b) for a, b in zip(got, got[1:]))]


def test_nothing_to_sort():
    order, shared = sort_strings([])
    assert len(order) == len(shared) == 0


def slow_cut(texts: list[str | None], length: int) -> list[tuple]:
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + length] for t in data for i in range(len(t) - length + 1))
    result = []
    for t in data:
        hit = {p for i in range(len(t) - length + 1) if seen[t[i : i + length]] > 1 for p in range(i, i + length)}
        spans = [(a, min(b for b in range(a, len(t) + 1) if b not in hit)) for a in sorted(hit) if a - 1 not in hit]
        result.append((len(t), spans, bytes(b for i, b in enumerate(t) if i not in hit)))
    return result


def check(spark, texts: list[str | None], length: int) -> list[tuple]:
    keys = [None if i % 5 == 0 else i % 17 for i in range(len(texts))]
    docs = spark.createDataFrame([(k, t, "clash", 0) for k, t in zip(keys, texts)], "id long, text string, spans string, copies int")
    rows = repeated_passages.cut_repeats(docs, "id", "text", length).collect()
    got = Counter((r.id, r.n_bytes, tuple(map(tuple, r["spans"])), bytes(r.kept)) for r in rows)
    want = slow_cut(texts, length)
    assert got == Counter((k, n, tuple(spans), kept) for k, (n, spans, kept) in zip(keys, want))
    return want


def corpus(seed: int, count: int = 40) -> list[str | None]:
    """Texts with shared passages, edits within them, runs of one letter, exact copies and odd rows."""
    rng = random.Random(seed)
    some = lambda n: "".join(rng.choices("abcdé ", k=n))
    passages = [some(60), some(25), "-" * 50, "ab" * 30]
    texts = [some(rng.randrange(40)) + rng.choice(passages)[rng.randrange(10) :] + some(rng.randrange(40)) for _ in range(count)]
    edited = [t[:30] + "X" + t[31:] for t in texts[:10]]
    return [*texts, *edited, texts[0], texts[0], "", None, "é", passages[0]]


@pytest.mark.parametrize("length", [2, 12, 20])
def test_cuts_match_a_count_of_all_windows(spark, length):
    assert any(spans for _, spans, _ in check(spark, corpus(length), length))


def test_crowded_anchors_and_short_segments_give_the_same(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "CROWD", 2)
    check(spark, corpus(7), 12)
    monkeypatch.setattr(repeated_passages, "CROWD", 1000)
    monkeypatch.setattr(repeated_passages, "SEGMENT_BYTES", 30)
    monkeypatch.setattr(repeated_passages, "SORT_AT_ONCE", 5)
    check(spark, corpus(8), 12)


def test_a_very_long_text(spark):
    rng = random.Random(5)
    letters = "".join(rng.choices("abcdefghij \n", k=5_000_000))
    docs = spark.createDataFrame([(letters + "".join(reversed(letters[:1000])) + letters[100:400],), (letters[4_194_000:4_195_000],)], "text string").withColumn("id", F.lit(1))
    cut = {r.n_bytes: [tuple(s) for s in r["spans"]] for r in repeated_passages.cut_repeats(docs, "id", "text").collect()}
    assert cut == {5_001_300: [(100, 400), (4_194_000, 4_195_000), (5_001_000, 5_001_300)], 1000: [(0, 1000)]}


def test_no_texts(spark):
    check(spark, [], 12)
    check(spark, [None, ""], 12)


def test_texts_are_shuffled_once(spark):
    folder = tempfile.mkdtemp(prefix="texts-") + "/docs"
    spark.createDataFrame([(i, "ab" * i) for i in range(9)], "n long, body string").write.parquet(folder)
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        plan = repeated_passages.cut_repeats(spark.read.parquet(folder), "n", "body", 5)._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(re.findall(r"FileScan parquet \[n#\d+L?,body#", plan)) == 1
