"""Near-duplicate texts by SimHash fingerprints.

A fingerprint is split into more blocks than two linked ones may have
differing bits, so linked fingerprints agree on several whole blocks.
Fingerprints are joined on every such choice of blocks, and only those that
meet are compared. Within a bucket the comparison returns links that connect
what belongs together, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stormlens.llm.components import connected_components
from stormlens.llm.texts import LOWER, map_texts, whole_row
from stormlens.workspace import shared_dir

HASH_SEED = 42
#: Fingerprints of one bucket that are compared in one task; larger buckets are dealt out in tiles.
TILE = 20_000
#: Buckets up to this size are compared pair by pair.
SMALL = 16
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, shingle: int) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit integer.

    A-Z count as lower case and words end at ASCII white space. Repeated
    shingles count each time. A text of fewer words than a shingle is one
    shingle; a text without words, or NULL, gives 0.
    """
    words = (text or b"").translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = [0, *np.cumsum([len(w) + 1 for w in words]).tolist()]
    last = max(len(words) - shingle, 0)
    ends = [e - 1 for e in starts[min(shingle, len(words)) :]]
    ones = np.zeros(64, np.int64)
    for at in range(0, last + 1, _HASHES_AT_ONCE):
        spans = zip(starts[at : min(at + _HASHES_AT_ONCE, last + 1)], ends[at : at + _HASHES_AT_ONCE])
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, [joined[s:e] for s, e in spans], repeat(HASH_SEED)), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > last + 1, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, text: str, keep: dict[str, Column], shingle: int) -> DataFrame:
    """Return the ``keep`` columns and the ``fingerprint`` of every whole text."""
    new = T.StructType().add("fingerprint", "long")
    return map_texts(docs, text, keep, new, lambda: lambda texts: [[fingerprint(t, shingle) for t in texts]])


def block_masks(distance: int, blocks: int) -> list[int]:
    """Signed bit masks, one for every choice of blocks that fingerprints within ``distance`` bits may agree on."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    block = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    masks = (sum(chosen) for chosen in combinations(block, blocks - distance))
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def links_within(members: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect exactly the ``members`` that chains of close fingerprints connect."""
    left, right = [], []
    rest = members
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            close = np.bitwise_count(rest ^ at) <= distance
            near, rest = rest[close], rest[~close]
            left.append(np.full(len(near), at))
            right.append(near)
            reached.extend(near)
    empty = members[:0]
    return np.concatenate([empty, *left]), np.concatenate([empty, *right])


def links_in_groups(group: np.ndarray, members: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within each run of equal ``group`` values; ``members`` are unsigned fingerprints."""
    cuts = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1], [True]]))
    sizes = np.diff(cuts)
    found = [links_within(members[cuts[i] : cuts[i + 1]], distance) for i in np.flatnonzero(sizes > SMALL)]
    small = np.repeat(sizes <= SMALL, sizes)
    group, members = group[small], members[small]
    for step in range(1, SMALL):
        close = (group[step:] == group[:-step]) & (np.bitwise_count(members[step:] ^ members[:-step]) <= distance)
        found.append((members[:-step][close], members[step:][close]))
    return tuple(np.concatenate(side) for side in zip(*found))


def close_links(prints: DataFrame, distance: int, blocks: int) -> DataFrame:
    """Links (``a``, ``b``) that connect the distinct fingerprints in ``prints`` wherever at most ``distance`` bits differ."""
    masks = block_masks(distance, blocks)
    keys = F.array(*(F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)))
    met = prints.select("fingerprint", F.explode(keys).alias("bucket"))
    tiles = met.groupBy("bucket").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles")).where("tiles > 1")
    # A large bucket is cut into tiles, and each pair of tiles is compared on its own.
    own = F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).cast("int")
    cell = F.transform(F.sequence(F.lit(0), F.col("tiles") - 1), lambda t: F.xxhash64("bucket", F.least(t, own), F.greatest(t, own)))
    dealt = met.join(tiles, "bucket", "left").select(
        "fingerprint", F.explode(F.when(F.col("tiles") > 1, cell).otherwise(F.array("bucket"))).alias("bucket")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_group, open_members = np.empty(0, np.int64), np.empty(0, np.uint64)

        def links(group, members):
            a, b = links_in_groups(group, members, distance)
            return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (a, b)], ["a", "b"])

        for batch in batches:
            group = np.concatenate([open_group, batch.column(0).to_numpy()])
            members = np.concatenate([open_members, batch.column(1).to_numpy().view(np.uint64)])
            done = np.searchsorted(group, group[-1]) if len(group) else 0  # the last group may go on
            open_group, open_members = group[done:], members[done:]
            if done:
                yield links(group[:done], members[:done])
        if len(open_group):
            yield links(open_group, open_members)

    ordered = dealt.select("bucket", "fingerprint").repartition("bucket").sortWithinPartitions("bucket")
    return ordered.mapInArrow(compare, "a long, b long").distinct()


def near_duplicates(
    docs: DataFrame, key: str, text: str, shingle: int = 4, distance: int = 4, blocks: int = 7
) -> DataFrame:
    """Group texts whose fingerprints are linked by chains of at most ``distance`` differing bits.

    Returns one row per row of ``docs``: ``key``, ``fingerprint`` (signed
    64-bit) and ``component``, the smallest key in its group. NULL keys link
    like others but never name a group that has another key. More ``blocks``
    make buckets smaller and copy each fingerprint to more of them; seven suit
    up to about 2**27 distinct fingerprints, and ten up to about 2**38.
    """
    shared_dir(docs.sparkSession)
    marked = fingerprints(docs, text, {"key": F.col(key)}, shingle).checkpoint()
    prints = marked.groupBy("fingerprint").agg(F.min("key").alias("first")).checkpoint()
    linked = connected_components(close_links(prints, distance, blocks), "a", "b")
    rooted = prints.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("root")
    )
    # Written out, so that the join after it can split a large group over several tasks.
    named = rooted.groupBy("root").agg(F.min("first").alias("component")).checkpoint()
    groups = rooted.join(named, "root").select("fingerprint", "component")
    return marked.join(groups, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component")


def keep_first(docs: DataFrame, key: str, text: str, shingle: int = 4, distance: int = 4) -> DataFrame:
    """One row of each group of near duplicates, with all its columns: the one with the smallest key.

    Of rows that repeat a key and its text, one stays. A NULL key is the smallest.
    """
    own = F.struct(F.col(key).alias("key"), F.sha2(F.coalesce(F.col(text).cast("string"), F.lit("")), 256).alias("content"))
    groups = near_duplicates(docs.select(own.alias("row"), F.col(text).alias("content")), "row", "content", shingle, distance)
    first = groups.where(F.col("row") == F.col("component")).select("row").distinct()
    rows = docs.select(own.alias("row"), whole_row(docs).alias("document"))
    return rows.join(first, "row", "left_semi").dropDuplicates(["row"]).select("document.*")
