"""What conversations share: a trie of their beginnings, turn by turn.

Every turn gets an id of fixed width: a digest of its role and text, and its
number of words in big-endian order. A conversation is the string of its turns'
ids. Equal conversations are put together, the distinct ones sorted over the
whole cluster, and each stretch of them goes into an adaptive radix tree; only
depths at which an id ends are nodes of the trie. Sorting spreads even the
conversations that all begin alike. A beginning that continues into the next
stretch is counted there too, without being counted as new, and the sums of both
are added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stormlens.llm.radix_tree import RadixTree
from stormlens.workspace import shared_dir

#: Bytes of a turn's id: a digest and the number of words.
DIGEST_BYTES, COUNT_BYTES = 16, 4
WIDTH = DIGEST_BYTES + COUNT_BYTES
#: Bytes of conversations that one tree holds.
TREE_BYTES = 16 << 20
#: Consecutive conversation ids that are packed together before a digest of all of a node's.
ID_BLOCK = 4096

_LONG = pa.int64()
_NODES = pa.schema([
    ("node", pa.binary()), ("parent", pa.binary()), ("depth", _LONG), ("first", _LONG), ("n_convs", _LONG),
    ("n_children", _LONG), ("n_leaves", _LONG), ("saved_tokens", _LONG),
])


def gather_turns(rows: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """One row per conversation: its id and ``turns``, an array of (role, text) in the order of ``turn``.

    A NULL turn comes first, equal ones go by role and text, and a NULL role or
    text becomes empty. Turns with a NULL conversation id form one conversation.
    """
    empty = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    ordered = F.sort_array(F.collect_list(F.struct(F.col(turn).alias("at"), empty(role).alias("role"), empty(text).alias("text"))))
    return rows.groupBy(conversation).agg(F.transform(ordered, lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))).alias("turns"))


def turn_path(turns: Column | str) -> Column:
    """The ids of all turns of a conversation, joined."""

    def turn_id(turn: Column) -> Column:
        digest = F.md5(F.concat(F.length(turn.role).cast("string"), F.lit(":"), turn.role, turn.text).cast("binary"))
        return F.concat(digest, F.lpad(F.hex(F.regexp_count(turn.text, F.lit(r"[^ \t-\r]+"))), 2 * COUNT_BYTES, "0"))

    return F.unhex(F.array_join(F.transform(F.coalesce(turns, F.array().cast("array<struct<role:string,text:string>>")), turn_id), ""))


def shared_turns(a: bytes, b: bytes) -> int:
    """How many first turns two conversations share."""
    low, high = 0, min(len(a), len(b)) // WIDTH
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[: middle * WIDTH] == b[: middle * WIDTH] else (low, middle - 1)
    return low


def trie_nodes(paths: list[bytes], counts: list[int], firsts: list[int], before: bytes | None, after: bytes | None) -> list[tuple]:
    """Nodes of the trie of some sorted distinct ``paths``, each with its number of conversations and smallest id.

    ``before`` and ``after`` are the paths next to these in the order of all
    paths. What a node shares with ``before`` was counted there as new.
    """
    tree = RadixTree()
    for path, count, first in zip(paths, counts, firsts):
        tree.insert(path, (count, first))
    old = -1 if before is None else shared_turns(before, paths[0])  # the deepest node that is not new
    extended = after is not None and after.startswith(paths[-1])
    made: list[tuple] = []
    path, digests, states = bytearray(), [hashlib.md5().digest()], [hashlib.md5()]
    sums: list[list] = [[0, None, 0, 0, 0]]  # per open node: conversations, smallest id, nodes right below, leaves, saved tokens
    for node, down in tree.walk():
        if down:
            path += node.edge
            for end in range((len(path) - len(node.edge)) // WIDTH + 1, len(path) // WIDTH + 1):
                del states[end:], digests[end:]
                states.append(states[-1].copy())
                states[-1].update(path[(end - 1) * WIDTH : end * WIDTH])
                digests.append(states[-1].digest())
            count, first = node.value or (0, None)
            sums.append([count, first, 0, 0, 0])
            continue
        count, first, children, leaves, saved = sums.pop()
        above = (len(path) - len(node.edge)) // WIDTH
        top = above + 1 if node.edge else 0
        for depth in range(len(path) // WIDTH, top - 1, -1):
            ends_here = node.value is not None and depth * WIDTH == len(path)
            if ends_here and not children and not (extended and path == paths[-1]):
                leaves += 1
            new = depth > old or path[: depth * WIDTH] != before[: depth * WIDTH]
            words = int.from_bytes(path[depth * WIDTH - COUNT_BYTES : depth * WIDTH]) if depth else 0
            saved += count * words - new * words
            made.append((digests[depth], digests[depth - 1] if depth else None, depth, first, count, children, leaves, saved))
            children = int(new)
        over = sums[-1]
        over[0] += count
        over[1] = first if over[1] is None else min(over[1], first)
        over[2] += children
        over[3] += leaves
        over[4] += saved
        del path[len(path) - len(node.edge) :]
    return made


def prefix_trie(conversations: DataFrame, key: str, turns: str) -> DataFrame:
    """The trie of all beginnings of the conversations: one row per distinct sequence of first turns.

    ``turns`` is an array of (role, text), as :func:`gather_turns` makes it; NULL
    counts as no turns. Returns ``node`` (a digest of the sequence), ``parent``,
    ``depth``, ``first`` (the smallest ``key`` of the conversations that begin
    with it), ``parent_first``, ``n_convs``, ``n_children``, ``n_leaves`` (in the
    node's subtree) and ``saved_tokens``: words that need no second reading if
    every shared turn of the subtree is read once. Keys are integers.
    """
    spark = conversations.sparkSession
    shared_dir(spark)
    distinct = conversations.select(F.col(key).cast("long").alias("first"), turn_path(turns).alias("path")).groupBy("path").agg(
        F.count("*").alias("n"), F.min("first").alias("first")
    )
    ordered = distinct.repartitionByRange("path").sortWithinPartitions("path").withColumn("part", F.spark_partition_id()).checkpoint()
    ends = {r.part: (bytes(r.low), bytes(r.high)) for r in ordered.groupBy("part").agg(F.min("path").alias("low"), F.max("path").alias("high")).collect()}
    parts = sorted(ends)
    lows, highs = [ends[p][0] for p in parts], [ends[p][1] for p in parts]
    beside = dict(zip(parts, zip([None, *highs[:-1]], [*lows[1:], None])))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        size, begun, before, after = 0, False, None, None

        def nodes(following: bytes | None) -> pa.RecordBatch:
            rows = trie_nodes([r["path"] for r in held], [r["n"] for r in held], [r["first"] for r in held], before, following)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _NODES.types)], schema=_NODES)

        for batch in batches:
            for row in batch.to_pylist():
                if not begun:
                    (before, after), begun = beside[row["part"]], True
                if size >= TREE_BYTES:
                    yield nodes(row["path"])
                    before, size = held[-1]["path"], 0
                    held.clear()
                held.append(row)
                size += len(row["path"]) + 1
        if held:
            yield nodes(after)

    added = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    nodes = ordered.mapInArrow(run, from_arrow_schema(_NODES)).groupBy("node").agg(
        F.any_value("parent").alias("parent"), F.any_value("depth").alias("depth"), F.min("first").alias("first"),
        *(F.sum(c).alias(c) for c in added),
    ).checkpoint()
    above = nodes.select(F.col("node").alias("parent"), F.col("first").alias("parent_first"))
    return nodes.join(above, "parent", "left").select("node", "parent", "depth", "first", "parent_first", *added)


def ending_ids(conversations: DataFrame, key: str, turns: str) -> DataFrame:
    """Digest of the ids of all conversations that end at each ``node``: SHA-256 of them as text, ascending, with commas.

    Ids travel in sorted blocks, and a node's blocks are hashed one after
    another as they arrive, so not even the ids of a hot node are held at once.
    """
    own = conversations.select(F.md5(turn_path(turns)).alias("end"), F.col(key).cast("long").alias("id")).where("id IS NOT NULL")
    listed = F.array_join(F.transform(F.sort_array(F.collect_list("id")), lambda i: i.cast("string")), ",")
    blocks = own.groupBy("end", F.floor(F.col("id") / ID_BLOCK).alias("block")).agg(listed.alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        schema = pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())])
        for batch in batches:
            done = []
            for end, _, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if end == node:
                    state.update(b"," + ids.encode())
                    continue
                if node is not None:
                    done.append((bytes.fromhex(node), state.hexdigest()))
                node, state = end, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, d)) for d in done], schema)
        if node is not None:
            yield pa.RecordBatch.from_pylist([{"node": bytes.fromhex(node), "ends_sha256": state.hexdigest()}], schema)

    return blocks.repartition("end").sortWithinPartitions("end", "block").mapInArrow(run, "node binary, ends_sha256 string")
