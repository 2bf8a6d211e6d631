"""Find benchmark passages in documents by a prefix-filtered set join.

Every benchmark item is cut into windows of consecutive words, and every window
into shingles. A window lies in a document only if all its shingles do, so it is
enough to join on one of them: the one that is rarest in the documents. Where it
is found, its place says where the window would have to begin and end; if it
fits, the words are compared.

Of the documents, only shingles that the benchmark may have are passed on, told
by a filter of fixed size. Words travel as 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stormlens.llm.texts import map_texts, slices
from stormlens.workspace import new_version, shared_dir

#: Slots of the filter by which documents know the benchmark's shingles (16 MB), and of one of the bitmaps that Spark makes, as powers of two.
SLOT_BITS, BLOCK_BITS = 27, 15

#: Letters and digits as lower case, everything else in ASCII as a space.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def hash_words(text: bytes | None) -> list[int]:
    """Hashes of the runs of ASCII letters and digits and of non-ASCII characters, with A-Z as lower case."""
    return list(map(xxhash.xxh3_64_intdigest, (text or b"").translate(_WORD_BYTES).split()))


def hash_shingles(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive words."""
    count = max(len(words) - size + 1, 0)
    mixed = np.full(count, size, np.uint64)
    for i in range(size):
        mixed = (mixed ^ words[i : i + count]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed


def cut_windows(benchmark: DataFrame, key: str, text: str, window: int, shingle: int) -> DataFrame:
    """All windows of all items: ``item``, ``words`` (their hashes), ``size`` of a shingle and ``shingles`` in order.

    An item with fewer words than a window is one window.
    """
    schema = pa.schema([("item", pa.string()), ("words", pa.binary()), ("size", pa.int32()), ("shingles", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                for item, value in zip(part.column(0).to_pylist(), part.column(1).cast(pa.binary()).to_pylist()):
                    words = np.array(hash_words(value), np.uint64)
                    length = min(window, len(words))
                    size = min(shingle, length)
                    parts = hash_shingles(words, size).view(np.int64) if length else ()
                    made = [
                        {"item": item, "words": words[i : i + length].tobytes(), "size": size, "shingles": parts[i : i + length - size + 1]}
                        for i in range(len(words) - length + 1 if length else 0)
                    ]
                    yield pa.RecordBatch.from_pylist(made, schema)

    rows = benchmark.select(F.col(key).cast("string"), F.col(text).cast("string"))
    return rows.mapInArrow(run, "item string, words binary, size int, shingles array<long>")


def build_filter(windows: DataFrame) -> np.ndarray:
    """A bit for every slot that a shingle of the windows falls into."""
    slot = F.explode(F.transform("shingles", lambda s: s.bitwiseAND((1 << SLOT_BITS) - 1))).alias("slot")
    block, bit = F.shiftright("slot", BLOCK_BITS), F.col("slot").bitwiseAND((1 << BLOCK_BITS) - 1)
    table = np.zeros((1 << (SLOT_BITS - BLOCK_BITS), 1 << (BLOCK_BITS - 3)), np.uint8)
    for row in windows.select(slot).groupBy(block.alias("block")).agg(F.bitmap_construct_agg(bit).alias("bits")).collect():
        table[row.block] = np.frombuffer(row.bits, np.uint8)
    return table.ravel()


def _candidates(docs: DataFrame, text: str, windows: DataFrame, window: int, shingle: int) -> DataFrame:
    """``key`` and ``n_words`` of every document, and the ``hits``: shingles that the benchmark may have.

    A hit has its ``place``, the ``words`` around it as far as a window may reach,
    and how many of them come ``before`` it.
    """
    sizes = sorted(r[0] for r in windows.select("size").distinct().collect())
    shared = docs.sparkSession.sparkContext.broadcast(build_filter(windows))

    def prepare():
        bits = shared.value

        def search(texts: list[bytes | None]) -> tuple[list[int], list[list[dict]]]:
            own = [hash_words(t) for t in texts]
            counts = np.fromiter(map(len, own), np.int64, len(own))
            words = np.fromiter((w for words in own for w in words), np.uint64, int(counts.sum()))
            ends = np.cumsum(counts)
            hits: list[list[dict]] = [[] for _ in texts]
            for size in sizes:
                made = hash_shingles(words, size)
                slot = made & np.uint64((1 << SLOT_BITS) - 1)
                found = np.flatnonzero(bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1)
                doc = np.searchsorted(ends, found, "right")
                inside = found + size <= ends[doc]
                reach = window - size if size == shingle else 0  # a window of fewer words than a shingle is all shingle
                for at, d, value in zip(found[inside].tolist(), doc[inside].tolist(), made[found[inside]].view(np.int64).tolist()):
                    begin = int(ends[d] - counts[d])
                    low = max(begin, at - reach)
                    around = words[low : min(int(ends[d]), at + size + reach)].tobytes()
                    hits[d].append({"shingle": value, "place": at - begin, "before": at - low, "words": around})
            return counts.tolist(), hits

        return search

    hit = T.StructType().add("shingle", "long").add("place", "long").add("before", "integer").add("words", "binary")
    return map_texts(docs, text, {"key": F.col("key")}, T.StructType().add("n_words", "long").add("hits", T.ArrayType(hit)), prepare)


def _rarest(windows: DataFrame, hits: DataFrame) -> DataFrame:
    """Each distinct window (``words``) with its rarest ``shingle`` and where in it that lies; none if a shingle never occurs."""
    seen = hits.groupBy("shingle").agg(F.count("*").alias("n"))
    parts = windows.select("words", "shingles").dropDuplicates(["words"]).select(
        "words", F.size("shingles").alias("wanted"), F.posexplode("shingles").alias("offset", "shingle")
    )
    best = F.min(F.struct("n", "offset", "shingle")).alias("best")
    found = parts.join(seen, "shingle").groupBy("words", "wanted").agg(F.count("*").alias("found"), best)
    return found.where("found = wanted").select("words", "best.offset", "best.shingle")


def benchmark_passages(
    docs: DataFrame, key: str, text: str,
    benchmark: DataFrame, item_key: str, item_text: str,
    window: int = 10, shingle: int = 5,
) -> DataFrame:
    """Find every occurrence of a benchmark window in every whole text.

    Returns one row per row of ``docs``: ``key``, ``n_words``, ``spans`` (word
    positions of the windows found, end exclusive, sorted), ``n_hit`` (how many
    words they cover) and ``items`` (keys, as text, of the items found). NULL and
    empty texts have no words. Repeated items and rows are found each time.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    windows = cut_windows(benchmark, item_key, item_text, window, shingle).checkpoint()
    folder = new_version(spark, "passage_hits")
    searched = _candidates(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), "text", windows, window, shingle)
    searched.withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    rows = spark.read.parquet(folder)

    hits = rows.select("row", F.explode("hits").alias("hit")).select("row", "hit.shingle", "hit.place", "hit.before", F.col("hit.words").alias("around"))
    start = F.col("place") - F.col("offset")
    same = F.substring("around", (F.col("before") - F.col("offset")) * 8 + 1, F.octet_length("words")) == F.col("words")
    found = hits.join(_rarest(windows, hits), "shingle").where((F.col("before") >= F.col("offset")) & same).select(
        "row", "words", F.struct(start.alias("start"), (start + F.octet_length("words") / 8).cast("long").alias("end")).alias("span")
    ).checkpoint()
    spans = found.groupBy("row").agg(F.sort_array(F.collect_set("span")).alias("spans"))
    items = found.select("row", "words").distinct().join(windows.select("words", "item").distinct(), "words").groupBy("row").agg(F.collect_set("item").alias("items"))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda a, s: F.struct(
            (a.n + F.greatest(s.end - F.greatest(s.start, a.end), F.lit(0))).alias("n"), F.greatest(a.end, s.end).alias("end")
        ),
        lambda a: a.n,
    )
    none = F.array().cast("array<struct<start:long,end:long>>"), F.array().cast("array<string>")
    return rows.select("row", "key", "n_words").join(spans.join(items, "row", "left"), "row", "left").select(
        F.col("key").alias(key), "n_words", F.coalesce("spans", none[0]).alias("spans"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", none[1]).alias("items"),
    )
