"""The trie of conversation beginnings against listing all of them. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from stormlens.llm import prefix_trie
from stormlens.llm.queries import shared_beginnings
from stormlens.llm.radix_tree import RadixTree

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, node string, depth string"


@pytest.mark.parametrize("letters,count", [(2, 200), (20, 300), (256, 3000)])
def test_tree_keeps_every_key_in_order(letters, count):
    rng = random.Random(letters)
    keys = [bytes(rng.randrange(letters) for _ in range(rng.randrange(1 + 600 // letters))) for _ in range(count)]
    tree, want = RadixTree(), {}
    for i, key in enumerate(keys):
        tree.insert(key, i)
        want[key] = i
    path, found = b"", []
    for node, down in tree.walk():
        if down:
            path += node.edge
            if node.value is not None:
                found.append((path, node.value))
        else:
            path = path[: len(path) - len(node.edge)]
    assert found == sorted(want.items())


def slow_trie(conversations: dict[int, list[tuple]]) -> Counter:
    members = defaultdict(list)
    for key, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(key)
    children = Counter(n[:-1] for n in members if n)
    leaves, saved = Counter(), Counter()
    for node, own in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(own) - 1) * (len(node[-1][1].split()) if node else 0)
    rows = []
    for node, own in members.items():
        ends = ",".join(str(k) for k in sorted(own) if len(conversations[k]) == len(node))
        above = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.append((min(own), len(node), above, len(own), children[node], leaves[node], saved[node], digest))
    return Counter(rows)


def check(spark, conversations: dict[int, list[tuple]]) -> None:
    rows = [(k, t or None, "clash", "clash") for k, t in conversations.items()]
    got = shared_beginnings(spark.createDataFrame(rows, SCHEMA)).collect()
    assert Counter(map(tuple, got)) == slow_trie(conversations)


def some_conversations(count: int, seed: int) -> dict[int, list[tuple]]:
    rng = random.Random(seed)
    turns = [("user", "a b"), ("user", "c"), ("user", ""), ("us", "era b"), ("bot", "é  è\n" * 3)]
    made = {i: [rng.choice(turns) for _ in range(rng.randrange(6))] for i in range(count)}
    return made | {count + i: [turns[0], *made[i]] for i in range(count)}


def test_nodes_match_a_list_of_all_beginnings(spark):
    check(spark, some_conversations(150, 1) | {-7: [("user", "a b")] * 300})


def test_many_small_trees_and_id_blocks_give_the_same(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "TREE_BYTES", 100)
    monkeypatch.setattr(prefix_trie, "ID_BLOCK", 3)
    check(spark, some_conversations(60, 2))


def test_few_or_no_conversations(spark):
    check(spark, {5: []})
    check(spark, {})


def test_turns_are_put_in_order(spark):
    rows = [(1, 2, "user", "last"), (1, None, None, "first"), (1, 1, "b", None), (1, 1, "a", "x"), (2, None, None, None)]
    table = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn long, role string, text string, turns string")
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in prefix_trie.gather_turns(table, "conv_id", "turn", "role", "text").collect()}
    assert got == {1: [("", "first"), ("a", "x"), ("b", ""), ("user", "last")], 2: [("", "")]}
