"""Aggregations that return labelled metrics."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bucket_totals(
    df: DataFrame,
    label: str,
    measure: Column | str,
    buckets: Mapping[str, Iterable[str]],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Sums of ``measure`` over possibly overlapping label sets, in one pass.

    One column per bucket; a row may count in several buckets. A bucket
    with no non-NULL value is NULL. With ``keys`` the sums are per group.
    """
    m = F.col(measure) if isinstance(measure, str) else measure
    sums = [
        F.sum(F.when(F.col(label).isin(list(labels)), m)).cast("long").alias(name)
        for name, labels in buckets.items()
    ]
    return df.groupBy(*keys).agg(*sums)


def keyword_counts(
    df: DataFrame, text: str, ident: str, words: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Distinct ``ident`` among rows whose ``text`` contains each word.

    One column per word; zero when nothing matches. Rows are first reduced
    to one per ``ident`` with a flag per word, so none is copied per word.
    """
    flags = [F.max(F.col(text).contains(w)).alias(f"_has{i}") for i, w in enumerate(words)]
    per_ident = df.groupBy(*keys, ident).agg(*flags)
    counts = [F.count(F.when(F.col(f"_has{i}"), F.col(ident))).alias(w) for i, w in enumerate(words)]
    return per_ident.groupBy(*keys).agg(*counts)


def keyword_counts_by(
    df: DataFrame, text: str, ident: str, words: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """:func:`keyword_counts` per group, stacked as (keys..., category, count)."""
    wide = keyword_counts(df, text, ident, words, keys)
    return stack_metrics(wide, list(words), ids=list(keys))


def stack_metrics(
    df: DataFrame,
    metrics: Sequence[str],
    name: str = "category",
    value: str = "count",
    ids: Sequence[str] = (),
) -> DataFrame:
    """Turn metric columns into (name, value) rows, in the given order."""
    return df.unpivot(list(ids), list(metrics), name, value)


def attach_group_total(detail: DataFrame, key: str, measure: str, name: str) -> DataFrame:
    """Add to each detail row the sum of ``measure`` over its ``key`` group.

    Meant for pre-aggregated detail (such as one row per place and
    coordinate): the group total is a window sum, so it repeats on every
    row of the group and must not be summed again. NULL when the group has
    no non-NULL value.
    """
    return detail.withColumn(name, F.sum(F.col(measure)).over(Window.partitionBy(key)).cast("long"))


def with_share(df: DataFrame, measure: str, name: str = "share") -> DataFrame:
    """Each row's ``measure`` divided by the column total; NULL when it is 0.

    The total is a scalar subquery, computed once and broadcast as a
    literal, so no step gathers the rows into one partition.
    """
    total = df.agg(F.sum(F.col(measure)).cast("double")).scalar()
    return df.withColumn(name, F.try_divide(F.col(measure).cast("double"), total))
