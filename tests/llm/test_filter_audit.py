"""The filter audit against applying every order of the filters. All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import permutations

from pyspark.sql import functions as F

from stormlens.llm import filter_audit


def slow_audit(docs: list[tuple], names: str) -> Counter:
    """docs: (part, failed letters, good, toxic)."""
    parts, rows = defaultdict(list), []
    for part, *rest in docs:
        parts[part or ""].append(rest)
    for part, own in parts.items():
        steps, total = [], Counter()
        for order in permutations(names):
            left, gone = own, []
            for step, name in enumerate(order, 1):
                out = [d for d in left if name in d[0]]
                redundant = sum(name in d[0] for d in gone)
                left, gone = [d for d in left if name not in d[0]], gone + out
                total[name] += len(out)
                unique = sum(d[0] == name for d in own)
                steps.append((name, part, "".join(order), step, len(left), len(out), redundant, unique, sum(d[1] for d in out), sum(d[2] for d in out)))
        rows += [(*s[1:], total[s[0]]) for s in steps]
    return Counter(rows)


def test_every_order_matches_applying_it(spark):
    rng = random.Random(3)
    docs = [(rng.choice(["a", "b", "", None]), "".join(n for n in "PQRS" if rng.random() < 0.4), rng.random() < 0.5, rng.random() < 0.2) for _ in range(300)]
    docs.append(("only one", "", True, False))
    rows = spark.createDataFrame([(*d, 1, "clash") for d in docs], "source string, failed string, good boolean, toxic boolean, n int, code string")
    failed = {name: F.col("failed").contains(name) for name in "PQRS"}
    got = filter_audit.audit(rows, "source", failed, "n", "good", "toxic")
    assert Counter(map(tuple, got.collect())) == slow_audit(docs, "PQRS")


def test_nothing_to_audit(spark):
    rows = spark.createDataFrame([], "source string, bad boolean, n int, good boolean, toxic boolean")
    assert filter_audit.audit(rows, "source", {"A": F.col("bad")}, "n", "good", "toxic").count() == 0


def test_copies_of_a_smaller_key(spark):
    rng = random.Random(4)
    rows = [(rng.choice([None, *range(12)]), rng.choice("xyz"), rng.choice(["p", None])) for _ in range(80)]
    got = filter_audit.mark_copies(spark.createDataFrame(rows, "id int, content string, part string"), "id", "content", ["part"])
    order = lambda key: (key is None, key or 0)
    least = {c: min((k for k, other, _ in rows if other == c), key=order) for c in "xyz"}
    want = Counter((part, order(least[c]) < order(k)) for k, c, part in rows)
    assert {(r.part, r["copy"]): n for r in got.groupBy("part", "copy").agg(F.sum("n").alias("n")).collect() for n in [r.n]} == want


def test_text_failures(spark):
    plain = " ".join(f"word{i}" for i in range(50))
    texts = {
        "plain": plain, "short": plain[:-7], "repetitive": plain + " word1" * 30, "capitals": "ÉÈ" + plain.upper(), "symbols": plain + "\n#",
        "empty": "", "null": None, "long": plain + " é" * 500_000,
    }
    rows = spark.createDataFrame([(k, t, "clash") for k, t in texts.items()], "id string, text string, digest string")
    tests = ["few_words", "repetitive", "capitals", "symbols"]
    found = filter_audit.text_failures(rows, "text", {"id": F.col("id")}).collect()
    assert {r.id: [t for t in tests if r[t]] for r in found} == {
        "plain": [], "short": ["few_words"], "repetitive": ["repetitive"], "capitals": ["capitals"], "symbols": ["symbols"],
        "empty": ["few_words"], "null": ["few_words"], "long": ["repetitive"],
    }
    assert len({bytes(r.digest) for r in found}) == len(texts) - 1
