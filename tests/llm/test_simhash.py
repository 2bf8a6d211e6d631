"""Fingerprints and near-duplicate groups against brute force."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from stormlens.llm import simhash
from stormlens.llm.components import connected_components

SCHEMA = "doc_id long, text string, component string, fingerprint int"


def slow_fingerprint(text: str | None, size: int) -> int:
    words = (text or "").lower().split()
    runs = [" ".join(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints: dict, distance: int) -> dict:
    """Smallest member that chains of close fingerprints reach, by comparing all pairs."""
    found = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= distance and found[a] < found[b]:
                    found[b], changed = found[a], True
    return found


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(50)]
    texts: list[str | None] = [" ".join(rng.choices(words, k=200)) for _ in range(12)]
    texts += [t.replace("w7 ", "w8 ", 1) for t in texts[:12]] + [texts[0], texts[0].upper(), "one", "one two", "", " \n", None]
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)]
    got = simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA), "doc_id", "text").collect()
    prints = {i: slow_fingerprint(t, 4) for i, t in enumerate(texts)}
    assert {r["doc_id"]: r["fingerprint"] % (1 << 64) for r in got} == prints
    assert {r["doc_id"]: r["component"] for r in got} == groups(prints, 4)


def test_large_buckets_are_cut_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 8)
    rng = random.Random(5)
    members = {0}
    while len(members) < 60:  # one large group of close fingerprints
        members.add(rng.choice(sorted(members)) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
    members |= {rng.getrandbits(63) for _ in range(20)}
    prints = {m - (1 << 64) if m >> 63 else m: m for m in members}
    links = simhash.close_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), 4, 7)
    assert all((prints[r.a] ^ prints[r.b]).bit_count() <= 4 for r in links.collect())
    joined = {r.node: r.component for r in connected_components(links, "a", "b").collect()}
    assert {p: joined.get(p, p) for p in prints} == groups(prints, 4)


def test_links_within_connects_without_all_pairs():
    members = np.arange(200, dtype=np.uint64)  # eight low bits: everything is connected
    a, _ = simhash.links_within(members, 4)
    assert len(a) == len(members) - 1


def test_components_of_a_long_chain_and_odd_edges(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7), (None, 3), (3, None)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, 101: 100}
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def test_one_document_of_each_group_stays(spark):
    same = " ".join(f"word{i}" for i in range(40))
    rows = [(5, same, "a", 1), (2, same, "b", 2), (2, same, "c", 3), (None, "only null", "d", 4), (9, "other text", "e", 5), (8, None, "f", 6)]
    kept = simhash.keep_first(spark.createDataFrame(rows, SCHEMA), "doc_id", "text")
    assert kept.columns == ["doc_id", "text", "component", "fingerprint"]
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [2, 8, 9, None]
    assert simhash.keep_first(spark.createDataFrame([], SCHEMA), "doc_id", "text").count() == 0
