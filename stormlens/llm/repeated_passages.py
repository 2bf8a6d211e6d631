"""Find and cut passages that occur more than once anywhere in a corpus, to the byte.

A window is a run of ``length`` bytes; one that also starts anywhere else is
repeated. Comparing every window with every other would shuffle each text many
times over, so windows are first gathered around anchors: the stretch with the
smallest hash within each window. Equal windows have equal anchors at equal
places. Neighbouring windows mostly share their anchor and travel as one run,
known by the hashes of its anchor and its content.

Runs that occur twice as a whole need no further look, and neither do anchors
that occur once. For the rest, such as the edges of copied passages, the bytes
on both sides of the anchor are sorted (see ``suffix_sort``). How far
neighbours in these two orders agree tells which windows are equal.

Equal runs are combined before every shuffle. An anchor with very many different surroundings is
compared window by window instead, spread over the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from stormlens.llm.suffix_sort import sort_strings
from stormlens.llm.texts import slices
from stormlens.workspace import new_version, shared_dir

#: Bytes that are hashed at once; longer texts are cut into overlapping segments of this size.
SEGMENT_BYTES = 1 << 20
#: Different surroundings of one anchor that are sorted in one task (about 8 MB); more are compared window by window.
CROWD = 20_000
#: Surroundings that are sorted together.
SORT_AT_ONCE = 20_000

_PLACE_BITS = 24
_BASE, _BASE_INVERSE = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)

_LONG = pa.int64()
_RUNS = pa.schema([("id", pa.binary()), *((n, _LONG) for n in ("copies", "first", "windows", "at", "anchor", "content"))])
_PIECES = pa.schema([("id", pa.binary()), *((n, _LONG) for n in ("anchor", "copies", "at")), ("before", pa.binary()), ("after", pa.binary())])
_SPANS = pa.list_(pa.struct([("start", _LONG), ("end", _LONG)]))
_CUT = pa.schema([("n_bytes", _LONG), ("spans", _SPANS), ("kept", pa.binary())])


def anchor_length(length: int) -> int:
    """Bytes of the anchors of windows of ``length`` bytes."""
    return max(length // 5, 1)


@cache
def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive bytes of ``data``."""
    room = 1 << max(len(data) - 1, 1).bit_length()
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE_INVERSE, room)[: len(data)], out=sums[1:])
    found = (sums[size:] - sums[:-size]) * _powers(_BASE, room)[: len(data) - size + 1]
    for _ in range(2):
        found ^= found >> np.uint64(32)
        found *= np.uint64(0xD6E8FEB86659FD93)
    return found ^ (found >> np.uint64(32))


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:])


def find_runs(segments: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with a common anchor: segment, first window, number of windows, place and hash of the anchor.

    Every segment has ``length`` bytes at least; places count from its start.
    """
    data = np.frombuffer(b"".join(segments), np.uint8)
    size = anchor_length(length)
    hashes = _hashes(data, size)
    mask = np.uint64((1 << _PLACE_BITS) - 1)
    placed = (hashes & ~mask) | np.arange(len(hashes), dtype=np.uint64)
    at = (_least(placed, length - size + 1) & mask).astype(np.int64)
    ends = np.cumsum([len(s) for s in segments])
    begins = np.concatenate([[0], ends[:-1]])
    inside = np.zeros(len(at) + 1, np.int64)
    np.add.at(inside, begins, 1)
    np.add.at(inside, ends - length + 1, -1)
    inside = np.cumsum(inside)[:-1] > 0
    new = inside.copy()
    new[1:] &= (at[1:] != at[:-1]) | ~inside[:-1]
    new[begins] = True
    first = np.flatnonzero(new)
    segment = np.searchsorted(ends, first, "right")
    last = np.minimum(np.append(first[1:], len(at)), ends[segment] - length + 1)
    return segment, first - begins[segment], last - first, at[first] - begins[segment], hashes[at[first]]


def _runs(texts: DataFrame, length: int) -> DataFrame:
    """Runs of all texts, and spans already known to be repeated (without an anchor).

    A run that a task meets more than once is returned once, with ``copies``.
    """

    def segments(values: list[bytes]) -> Iterator[list[tuple[int, int, bytes]]]:
        """Segments with the number of their text and where they begin in it, about ``SEGMENT_BYTES`` at a time."""
        held, size = [], 0
        for number, value in enumerate(values):
            for start in range(0, max(len(value) - length + 1, 0), SEGMENT_BYTES - length + 1):
                part = value[start : start + SEGMENT_BYTES]
                if held and size + len(part) > SEGMENT_BYTES:
                    yield held
                    held, size = [], 0
                held.append((number, start, part))
                size += len(part)
        if held:
            yield held

    def gather(ids: pa.Array, cut: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        row, offset = (np.array([c[part] for c in cut]) for part in (0, 1))
        segment, first, windows, at, anchor = find_runs([s for _, _, s in cut], length)
        views = [memoryview(s) for _, _, s in cut]
        bounds = zip(segment.tolist(), first.tolist(), (first + windows + length - 1).tolist())
        content = np.fromiter((xxhash.xxh3_64_intdigest(views[s][a:b]) for s, a, b in bounds), np.uint64, len(first))
        row, first, at = row[segment], first + offset[segment], at + offset[segment]
        _, one, kind, total = np.unique(content, return_index=True, return_inverse=True, return_counts=True)
        again = np.flatnonzero(total[kind] > 1)
        apart = np.flatnonzero((row[again][1:] != row[again][:-1]) | (first[again][1:] != (first + windows)[again][:-1])) + 1
        begin, end = again[np.append(0, apart)[: len(again)]], again[np.append(apart, len(again))[: len(again)] - 1]
        known = [np.zeros(len(begin), np.int64), first[begin], first[end] + windows[end] - first[begin]]
        runs = [total, first[one], windows[one], at[one], anchor[one].view(np.int64), content[one].view(np.int64)]
        both = [ids.take(pa.array(np.concatenate([row[one], row[begin]])))]
        both += [pa.array(np.concatenate([a, b])) for a, b in zip(runs, known)]
        both += [pa.concat_arrays([pa.array(a), pa.nulls(len(begin), _LONG)]) for a in runs[3:]]
        return pa.RecordBatch.from_arrays(both, schema=_RUNS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1, SEGMENT_BYTES):
                for cut in segments(part.column(1).cast(pa.binary()).to_pylist()):
                    yield gather(part.column(0).cast(pa.binary()), cut)

    return texts.select("id", "text").mapInArrow(run, from_arrow_schema(_RUNS))


def _pieces(texts: DataFrame, places: DataFrame, length: int) -> DataFrame:
    """The bytes around each of the anchors at ``places``: before it (backwards) and from it on, as far as its run goes."""
    wanted = places.groupBy("id").agg(F.collect_list(F.struct("anchor", "copies", "first", "windows", "at")).alias("places"))
    rows = texts.join(wanted, "id").select("id", "text", "places", "key")  # all columns, so that one shuffle of the texts serves every use

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                made = []
                for i, text, own in zip(part.column(0).to_pylist(), part.column(1).cast(pa.binary()).to_pylist(), part.column(2).to_pylist()):
                    for p in own:
                        end = p["first"] + p["windows"] + length - 1
                        made.append({**p, "id": i, "before": text[p["first"] : p["at"]][::-1], "after": text[p["at"] : end]})
                yield pa.RecordBatch.from_pylist(made, _PIECES)

    return rows.mapInArrow(run, from_arrow_schema(_PIECES))


def equal_windows(before: list[bytes], after: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Which windows around a set of anchors are equal to another one's: numbers of the anchors, and bytes that the window begins before each.

    The window that begins ``k`` bytes before its anchor is equal to another if
    they share ``k`` bytes before the anchor and the rest from it on. In sorted
    order, strings that share so many bytes lie side by side.
    """
    count = len(before)
    (left, left_shared), (right, right_shared) = sort_strings(before), sort_strings(after)
    most = np.fromiter(map(len, before), np.int64, count)
    least = length - np.fromiter(map(len, after), np.int64, count)
    left_class, right_class = np.empty(count, np.int64), np.empty(count, np.int64)
    found = []
    for k in range(int(most.max(initial=-1)) + 1):
        own = np.flatnonzero((least <= k) & (k <= most))
        if len(own) < 2:
            continue
        left_class[left] = np.cumsum(left_shared < k)
        right_class[right] = np.cumsum(right_shared < length - k)
        _, kind, total = np.unique(left_class[own] * (count + 1) + right_class[own], return_inverse=True, return_counts=True)
        equal = own[total[kind] > 1]
        found.append((equal, np.full(len(equal), k)))
    return tuple(np.concatenate([np.empty(0, np.int64), *part]) for part in (zip(*found) if found else ((), ())))


def _sorted_spans(pieces: DataFrame, length: int) -> DataFrame:
    """Repeated spans among pieces that share an anchor, found by sorting what lies around it."""

    def compare(held: list[pa.Table]) -> pa.RecordBatch:
        table = pa.concat_tables(held)
        number, back = equal_windows(table["before"].to_pylist(), table["after"].to_pylist(), length)
        single = table["copies"].to_numpy()[number] == 1
        number, start = number[single], (table["at"].to_numpy()[number] - back)[single]
        order = np.lexsort((start, number))
        number, start = number[order], start[order]
        apart = np.flatnonzero((number[1:] != number[:-1]) | (start[1:] != start[:-1] + 1)) + 1
        begin, end = np.append(0, apart)[: len(number)], np.append(apart, len(number))[: len(number)] - 1
        ids = table["id"].combine_chunks().take(pa.array(number[begin]))
        return pa.RecordBatch.from_arrays([ids, pa.array(start[begin]), pa.array(start[end] + length)], ["id", "start", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            part = pa.Table.from_batches([batch])
            anchors = part["anchor"].to_numpy()
            if rows >= SORT_AT_ONCE and len(anchors):  # an anchor's pieces stay together
                last = held[-1]["anchor"][-1].as_py()
                cut = int(np.argmax(anchors != last)) if (anchors != last).any() else len(anchors)
                held.append(part.slice(0, cut))
                rows += cut
                part = part.slice(cut)
                if len(part):
                    yield compare(held)
                    held, rows = [], 0
            if len(part):
                held.append(part)
                rows += len(part)
        if held:
            yield compare(held)

    ordered = pieces.repartition("anchor").sortWithinPartitions("anchor")
    return ordered.mapInArrow(run, "id binary, start long, end long")


def _crowded_spans(pieces: DataFrame, length: int) -> DataFrame:
    """Repeated windows among pieces whose anchors have very many surroundings, matched by a digest of each window."""
    schema = pa.schema([("id", pa.binary()), ("start", _LONG), ("copies", _LONG), ("window", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for p in batch.to_pylist():
                whole = p["before"][::-1] + p["after"]
                starts = range(len(whole) - length + 1)
                digests = [xxhash.xxh3_128_digest(whole[s : s + length]) for s in starts]
                first = p["at"] - len(p["before"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([p["id"]] * len(starts)), pa.array([first + s for s in starts]), pa.array([p["copies"]] * len(starts)), pa.array(digests)],
                    schema=schema,
                )

    windows = pieces.mapInArrow(run, from_arrow_schema(schema))
    repeated = windows.groupBy("window").agg(F.sum("copies").alias("n")).where("n > 1").select("window")
    return windows.where("copies = 1").join(repeated, "window", "left_semi").select("id", "start", (F.col("start") + length).alias("end"))


def _spans(texts: DataFrame, length: int) -> DataFrame:
    """Spans of repeated windows by text, in any order and overlapping."""
    spark = texts.sparkSession
    folder = new_version(spark, "passage_runs")
    _runs(texts, length).write.parquet(folder)
    found = spark.read.parquet(folder)
    runs = found.where("anchor IS NOT NULL")
    to_span = ["id", F.col("first").alias("start"), (F.col("first") + F.col("windows") + length - 1).alias("end")]
    repeated = runs.groupBy("anchor").agg(F.sum("copies").alias("n")).where("n > 1").select("anchor")
    suspects = runs.join(repeated, "anchor").checkpoint()
    place = F.min(F.struct("id", "first", "windows", "at")).alias("place")
    contents = suspects.groupBy("anchor", "content").agg(F.sum("copies").alias("copies"), F.count("*").alias("places"), place)
    whole = suspects.where("copies = 1").join(contents.where("places > 1").select("anchor", "content"), ["anchor", "content"], "left_semi")
    surroundings = contents.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    places = contents.join(surroundings, "anchor").select("anchor", "copies", "n", "place.*").checkpoint()
    return (
        found.where("anchor IS NULL").select(*to_span)
        .union(whole.select(*to_span))
        .union(_sorted_spans(_pieces(texts, places.where(F.col("n") <= CROWD), length), length))
        .union(_crowded_spans(_pieces(texts, places.where(F.col("n") > CROWD), length), length))
    )


def merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans (sorted by where they start) with those that touch or overlap made one."""
    merged: list[tuple[int, int]] = []
    for start, end in spans:
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def cut_repeats(docs: DataFrame, key: str, text: str, length: int = 200) -> DataFrame:
    """Cut every byte that a repeated window of ``length`` bytes covers.

    Returns, for every row of ``docs``: ``key``, ``n_bytes``, ``spans`` (what was
    cut, as maximal runs of bytes, end exclusive) and ``kept`` (the other
    bytes, joined). Windows lie within one text; they may overlap and may
    repeat within the same text. A NULL text counts as empty, and texts
    shorter than a window lose nothing. Keys may be NULL or repeat.
    """
    shared_dir(docs.sparkSession)
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    identity = F.unhex(F.md5(F.concat(F.coalesce(F.col(key).cast("string"), F.lit("")), F.lit("\0"), content).cast("binary")))
    # Never NULL, and said so: a join that first dropped NULL ids could not share its shuffle of the texts with the others.
    identity = F.coalesce(identity, F.lit(b""))
    texts = docs.select(identity.alias("id"), content.alias("text"), F.col(key).alias("key"))
    spans = _spans(texts, length).groupBy("id").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("found"))
    rows = texts.join(spans, "id", "left").select("key", "text", "found")
    schema = T.StructType([T.StructField(key, rows.schema["key"].dataType), *from_arrow_schema(_CUT).fields])
    arrow = to_arrow_schema(schema)

    def cut(value: bytes, found: list[dict] | None) -> tuple:
        spans = merge([(s["start"], s["end"]) for s in found or ()])
        edges = [0, *(e for s in spans for e in s), len(value)]
        kept = b"".join(value[a:b] for a, b in zip(edges[::2], edges[1::2]))
        return len(value), [{"start": a, "end": b} for a, b in spans], kept

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                made = zip(*map(cut, part.column(1).cast(pa.binary()).to_pylist(), part.column(2).to_pylist()))
                columns = [pa.array(c, t) for c, t in zip(made, _CUT.types)]
                yield pa.RecordBatch.from_arrays([part.column(0).cast(arrow.field(0).type), *columns], schema=arrow)

    return rows.mapInArrow(run, schema)
