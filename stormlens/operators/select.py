"""Operators that pick rows: one point per key, top keys, semi-joins."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def one_per_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One whole row per ``key``: the row with the smallest ``order`` values.

    Order columns compare in turn, NULLs last; remaining ties go to the
    smallest values of the other columns, so the choice is deterministic.
    Written as a ``min`` over a struct, which Spark combines map-side before
    the shuffle, so a key with millions of rows costs one row per mapper
    rather than a full sort of the key's rows.
    """
    rest = [c for c in df.columns if c != key and c not in order]
    parts = []
    for i, c in enumerate(order):
        parts += [F.col(c).isNull().alias(f"_missing{i}"), F.col(c).alias(f"_order{i}")]
    parts += [F.col(c).alias(f"_rest{i}") for i, c in enumerate(rest)]
    best = df.groupBy(key).agg(F.min(F.struct(*parts)).alias("_best"))
    picked = {c: F.col(f"_best._order{i}") for i, c in enumerate(order)}
    picked.update({c: F.col(f"_best._rest{i}") for i, c in enumerate(rest)})
    return best.select(*[F.col(key) if c == key else picked[c].alias(c) for c in df.columns])


def first_point_per_key(
    df: DataFrame, key: str, lat: str = "latitude", lon: str = "longitude"
) -> DataFrame:
    """One row per ``key`` with the smallest (lat, lon) of its rows.

    Latitude is compared first and NULLs sort last, so both values always
    come from the same row and are NULL only when no row has coordinates.
    """
    return one_per_key(df.select(key, lat, lon), key, [lat, lon])


def top_key(counts: DataFrame, key: str, measure: str) -> DataFrame:
    """The one key with the largest non-NULL measure; ties go to the smallest key.

    ``orderBy().limit(1)`` plans as a per-partition top-1 and a single-row
    merge, so the result is one row by construction.
    """
    return (
        counts.where(F.col(measure).isNotNull())
        .orderBy(F.col(measure).desc(), F.col(key).asc())
        .limit(1)
        .select(key)
    )


def locate(df: DataFrame, winners: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is among ``winners`` (a left semi-join).

    ``winners`` must be small by construction (such as the output of
    :func:`top_key`); it is broadcast so ``df`` is never shuffled.
    """
    return df.join(F.broadcast(winners), on=key, how="left_semi")


def co_occurring(
    df: DataFrame, keys: Sequence[str], pred_a: Column, pred_b: Column
) -> DataFrame:
    """Distinct ``keys`` having one row matching ``pred_a`` and one matching ``pred_b``.

    Equivalent to a semi-join of the two row sets on all keys, with NULL
    keys never matching, but computed as a single aggregation: each key
    group records whether it saw each kind of row.
    """
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    return (
        df.where(present & (pred_a | pred_b))
        .groupBy(*keys)
        .agg(F.max(pred_a.cast("int")).alias("_a"), F.max(pred_b.cast("int")).alias("_b"))
        .where((F.col("_a") == 1) & (F.col("_b") == 1))
        .select(*keys)
    )


def rank_within(df: DataFrame, group: Sequence[str], measure: str, name: str = "rank") -> DataFrame:
    """Add the standard competition rank of ``measure`` (descending) within ``group``."""
    w = Window.partitionBy(*group).orderBy(F.col(measure).desc()) if group else Window.orderBy(
        F.col(measure).desc()
    )
    return df.withColumn(name, F.rank().over(w))


def top_per_group(df: DataFrame, group: Sequence[str], measure: str, n: int = 1) -> DataFrame:
    """Rows whose rank of ``measure`` within ``group`` is at most ``n``; ties kept.

    Spark plans ``rank() <= n`` with a partial group limit ahead of the
    shuffle, so only each mapper's leading rows per group move.
    """
    return rank_within(df, group, measure, "_rank").where(F.col("_rank") <= n).drop("_rank")


def exclude_pairs(df: DataFrame, cols: Sequence[str], pairs: Iterable[Sequence[object]]) -> DataFrame:
    """Drop rows whose values in ``cols`` equal any of ``pairs``."""
    out = df
    for pair in pairs:
        match = F.lit(True)
        for c, v in zip(cols, pair, strict=True):
            match = match & (F.col(c) == F.lit(v))
        out = out.where(~F.coalesce(match, F.lit(False)))
    return out


def recode(
    df: DataFrame,
    col: str,
    mapping: DataFrame | Mapping[str, str],
    key: str = "category",
    value: str = "icon_url",
) -> DataFrame:
    """Replace whole values of ``col`` that have a mapping; leave the rest alone.

    ``mapping`` is either a small dict (applied as a map literal, no join)
    or a lookup table with unique ``key`` values, joined on ``col``; Spark
    broadcasts the table when its measured size allows.
    """
    if isinstance(mapping, Mapping):
        pairs = []
        for k, v in mapping.items():
            pairs += [F.lit(k), F.lit(v)]
        lookup = F.try_element_at(F.create_map(*pairs), F.col(col)) if pairs else F.lit(None)
        return df.withColumn(col, F.coalesce(F.when(F.col(col).isNotNull(), lookup), F.col(col)))
    table = mapping.select(F.col(key).alias("_from"), F.col(value).alias("_to"))
    joined = df.join(table, df[col] == table["_from"], "left")
    return joined.withColumn(col, F.coalesce(F.col("_to"), F.col(col))).drop("_from", "_to")
