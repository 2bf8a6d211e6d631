"""Benchmark passages in documents against a search over all windows."""

from __future__ import annotations

import random
import re

from stormlens.llm import decontaminate

DOCS = "doc_id long, text string, items string, spans int"


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def slow_search(text: str | None, items: list[tuple], window: int) -> tuple[int, int, set]:
    own, hit, found = words(text), set(), set()
    for key, item in items:
        passage = words(item)
        size = min(window, len(passage))
        for start in range(len(passage) - size + 1 if passage else 0):
            for at in range(len(own) - size + 1):
                if own[at : at + size] == passage[start : start + size]:
                    hit.update(range(at, at + size))
                    found.add(str(key))
    return len(own), len(hit), found


def check(spark, texts, items, window=10, shingle=5):
    docs = spark.createDataFrame([(i, t, "clash", 0) for i, t in enumerate(texts)], DOCS)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontaminate.benchmark_passages(docs, "doc_id", "text", benchmark, "item_id", "text", window, shingle).collect()
    want = {i: slow_search(t, items, window) for i, t in enumerate(texts)}
    assert {r.doc_id: (r.n_words, r.n_hit, set(r["items"])) for r in got} == want
    return want


def texts_and_items():
    rng = random.Random(2)
    some = lambda n: " ".join(rng.choices(["the", "of", "Été", "x9", "storm", "rain", "wind,", "--", "sea"], k=n))
    items = [(i, some(n)) for i, n in enumerate([30, 14, 10, 4, 1, 0])] + [(7, "?!"), (8, None), (9, "Storm over sea"), (9, "Storm over sea")]
    texts = [some(60) for _ in range(6)] + [some(5) + " " + items[0][1].upper() + " " + some(5), items[1][1][:40], "", None, "storm\nOVER... sea"]
    return texts, items


def test_passages_match_brute_force(spark):
    want = check(spark, *texts_and_items())
    assert any(n for _, n, _ in want.values())


def test_other_window_and_shingle_lengths(spark):
    check(spark, *texts_and_items(), window=3, shingle=2)
    check(spark, *texts_and_items(), window=6, shingle=1)


def test_a_crowded_filter_finds_the_same(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "SLOT_BITS", 15)
    check(spark, *texts_and_items())


def test_empty_tables(spark):
    check(spark, ["some text", None], [])
    check(spark, [], [(1, "some text")])
