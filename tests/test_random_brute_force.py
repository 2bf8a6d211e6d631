"""Core operators against plain-Python answers on random rows with NULLs, repeats and ties.

All rows are randomly generated for the tests.
"""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from stormlens.operators import bucket_totals, co_occurring, first_point_per_key, top_key

RNG = random.Random(11)


def maybe(value, p_null=0.2):
    return None if RNG.random() < p_null else value


def null_last(v):
    return (v is None, v if v is not None else 0.0)


def test_first_point_per_key(spark):
    rows = [(maybe(RNG.choice("abcdef"), 0.05), maybe(float(RNG.randint(0, 5))), maybe(float(RNG.randint(0, 5))))
            for _ in range(3000)]
    df = spark.createDataFrame(rows, "k string, latitude double, longitude double")
    got = {r[0]: (r[1], r[2]) for r in first_point_per_key(df, "k").collect()}
    want = {}
    for k, lat, lon in sorted(rows, key=lambda r: (null_last(r[1]), null_last(r[2]))):
        want.setdefault(k, (lat, lon))
    assert got == want


def test_top_key_ties_go_to_smallest(spark):
    for _ in range(5):
        counts = [(f"p{i}", maybe(RNG.randint(0, 4), 0.3)) for i in range(12)]
        df = spark.createDataFrame(counts, "place string, n long")
        got = [r[0] for r in top_key(df, "place", "n").collect()]
        present = [(p, n) for p, n in counts if n is not None]
        want = [min(present, key=lambda x: (-x[1], x[0]))[0]] if present else []
        assert got == want


def test_bucket_totals_overlap(spark):
    labels = ["a", "b", "c", "a ", None]
    buckets = {"x": ["a", "b"], "y": ["b", "c"], "z": ["zz"]}
    rows = [(RNG.choice(labels), maybe(RNG.randint(-3, 9), 0.3), RNG.choice("uv")) for _ in range(2000)]
    df = spark.createDataFrame(rows, "label string, m int, g string")
    got = {r["g"]: (r["x"], r["y"], r["z"]) for r in bucket_totals(df, "label", "m", buckets, keys=["g"]).collect()}
    want = {}
    for g in "uv":
        sums = []
        for name in ("x", "y", "z"):
            vals = [m for lab, m, gg in rows if gg == g and lab in buckets[name] and m is not None]
            sums.append(sum(vals) if vals else None)
        want[g] = tuple(sums)
    assert got == want


def test_co_occurring_needs_both_kinds_on_equal_keys(spark):
    rows = [(RNG.choice("pq"), maybe(float(RNG.randint(0, 2))), RNG.choice(["W", "S", "O"])) for _ in range(500)]
    df = spark.createDataFrame(rows, "place string, latitude double, kind string")
    both = co_occurring(df, ["place", "latitude"], F.col("kind") == "W", F.col("kind") == "S")
    got = {tuple(r) for r in both.collect()}
    kinds = defaultdict(set)
    for place, lat, kind in rows:
        if lat is not None:
            kinds[(place, lat)].add(kind)
    assert got == {k for k, v in kinds.items() if {"W", "S"} <= v}


def test_keyword_counts_distinct_ids(spark):
    from stormlens.operators import keyword_counts

    words = ["Sub", "Sta", "Hos"]
    texts = ["Sub Sta", "Sta", "sub", "Hos Sub", None, "Station"]
    rows = [(RNG.randint(1, 40), RNG.choice(texts)) for _ in range(800)]
    df = spark.createDataFrame(rows, "id long, text string")
    got = keyword_counts(df, "text", "id", words).first().asDict()
    want = {w: len({i for i, t in rows if t is not None and w in t}) for w in words}
    assert got == want


def test_top_per_group_keeps_ties(spark):
    from stormlens.operators import top_per_group

    rows = [(RNG.choice("gh"), f"k{i}", RNG.randint(0, 3)) for i in range(200)]
    df = spark.createDataFrame(rows, "g string, k string, n long")
    got = {tuple(r) for r in top_per_group(df, ["g"], "n", n=2).collect()}
    want = set()
    for g in "gh":
        values = [n for gg, _, n in rows if gg == g]
        for gg, k, n in rows:
            if gg == g and 1 + sum(v > n for v in values) <= 2:
                want.add((gg, k, n))
    assert got == want
