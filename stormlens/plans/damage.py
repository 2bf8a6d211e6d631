"""Analyses of damage reports: casualties, infrastructure and per-state labels.

``damage`` is either the table as delivered (``DAMAGE_SCHEMA``, with the
casualty count as raw text in ``people``) or the typed table
(``TYPED_DAMAGE_SCHEMA``, with ``people_raw`` and a parsed ``people``).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormlens.functions import in_labels, known, mentions_any, not_in_labels, parse_count
from stormlens.operators import (
    attach_group_total,
    bucket_totals,
    exclude_pairs,
    keyword_counts,
    keyword_counts_by,
    locate,
    rank_within,
    recode,
    stack_metrics,
    top_key,
    top_per_group,
)
from stormlens.schema import (
    ASSET_WORDS,
    BUILDING_WORDS,
    CASUALTY_BUCKETS,
    FATAL,
    LOSS_WORDS,
    MARKER_SIZE,
    RANK_EXCLUDED,
    RANK_EXCLUDED_PAIRS,
    STRUCTURAL,
)


def people_count(damage: DataFrame) -> Column:
    """The casualty count as an int, parsing raw text when needed."""
    if "people_raw" in damage.columns:
        return F.col("people")
    return parse_count("people")


def with_marker_size(df: DataFrame, size: int = MARKER_SIZE) -> DataFrame:
    """Add constant ``width`` and ``height`` for map bubbles."""
    return df.withColumns({"width": F.lit(size).cast("int"), "height": F.lit(size).cast("int")})


def _fatal_known_place(damage: DataFrame) -> DataFrame:
    return damage.where(in_labels("damage_type", FATAL) & known("place"))


def _structural_known_asset(damage: DataFrame) -> DataFrame:
    return damage.where(in_labels("damage_type", STRUCTURAL) & known("asset"))


def casualty_totals(damage: DataFrame, buckets: Mapping[str, Sequence[str]] = CASUALTY_BUCKETS) -> DataFrame:
    """Total dead, injured and missing over all reports, as (category, count) rows.

    Buckets overlap ('People injured and dead' counts in full under both
    dead and injured). Always one row per bucket; an empty bucket is NULL.
    """
    wide = bucket_totals(damage, "damage_type", people_count(damage), buckets)
    return stack_metrics(wide, list(buckets))


def casualties_by_state(damage: DataFrame, buckets: Mapping[str, Sequence[str]] = CASUALTY_BUCKETS) -> DataFrame:
    """Dead, injured and missing totals per known state."""
    rows = damage.where(known("state"))
    return bucket_totals(rows, "damage_type", people_count(damage), buckets, keys=["state"])


def fatal_sum_per_place(damage: DataFrame) -> DataFrame:
    """Sum of casualties over fatal reports per known place (NULL if none is readable)."""
    return (
        _fatal_known_place(damage)
        .groupBy("place")
        .agg(F.sum(people_count(damage)).cast("long").alias("value"))
    )


def casualties_by_place(damage: DataFrame) -> DataFrame:
    """Fatal-report casualty total per known place, on each of its coordinates.

    Reports are first summed at (place, latitude, longitude) grain; the
    place total is then a window sum over that small table, so the value
    repeats on every coordinate of the place and must not be summed again.
    """
    detail = (
        _fatal_known_place(damage)
        .groupBy("place", "latitude", "longitude")
        .agg(F.sum(people_count(damage)).alias("_sub"))
    )
    located = attach_group_total(detail, "place", "_sub", "value").drop("_sub")
    return with_marker_size(located)


def top_casualty_place(damage: DataFrame) -> DataFrame:
    """Every distinct coordinate of the known place with the largest fatal sum.

    Places whose sum is NULL cannot win; ties go to the smallest name.
    The coordinates come from all reports of that place, of any label.
    """
    winner = top_key(fatal_sum_per_place(damage), "place", "value")
    located = locate(damage, winner, "place").select("latitude", "longitude", "place").distinct()
    return with_marker_size(located)


def top_casualty_places(damage: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` known places with the largest fatal sums, ties kept."""
    sums = fatal_sum_per_place(damage).where(F.col("value").isNotNull())
    ranked = rank_within(sums, [], "value")
    return ranked.where(F.col("rank") <= n).select("place", "value", F.col("rank").cast("int"))


def damaged_buildings(damage: DataFrame, words: Sequence[str] = BUILDING_WORDS) -> DataFrame:
    """Coordinates of each infrastructure report naming a building or complex.

    ``place`` holds the asset text. Repeated reports stay repeated.
    """
    return _structural_known_asset(damage).where(mentions_any("asset", words)).select(
        F.col("asset").alias("place"), "latitude", "longitude"
    )


def economic_losses(damage: DataFrame, words: Sequence[str] = LOSS_WORDS) -> DataFrame:
    """Asset texts of infrastructure reports that mention losses or worth of damage."""
    return _structural_known_asset(damage).where(mentions_any("asset", words)).select(
        F.col("asset").alias("damage")
    )


def asset_mentions(damage: DataFrame, words: Sequence[str] = ASSET_WORDS) -> DataFrame:
    """Distinct units per asset keyword among infrastructure reports.

    Always one row per word, in order, zero when nothing matches; one unit
    may count under several words.
    """
    wide = keyword_counts(_structural_known_asset(damage), "asset", "unit_id", words)
    return stack_metrics(wide, list(words))


def asset_mention_shares(damage: DataFrame, words: Sequence[str] = ASSET_WORDS) -> DataFrame:
    """:func:`asset_mentions` with each count's share of the counts' sum."""
    wide = keyword_counts(_structural_known_asset(damage), "asset", "unit_id", words)
    total = reduce(add, (F.col(f"`{w}`") for w in words))
    stacked = stack_metrics(wide.withColumn("total", total), list(words), ids=["total"])
    return stacked.select("category", "count", F.try_divide(F.col("count").cast("double"), F.col("total")).alias("share"))


def keyword_mentions_by_state(damage: DataFrame, words: Sequence[str] = ASSET_WORDS) -> DataFrame:
    """Distinct units per asset keyword and known state; zeros included."""
    rows = _structural_known_asset(damage).where(known("state"))
    return keyword_counts_by(rows, "asset", "unit_id", words, ["state"])


def damage_type_by_state_counts(damage: DataFrame) -> DataFrame:
    """Rows per raw (state, damage_type) pair; NULL is a group in either column."""
    return damage.groupBy("state", "damage_type").count()


def top_category_by_state(
    damage: DataFrame,
    excluded_labels: Sequence[str] = RANK_EXCLUDED,
    exclude: Sequence[Sequence[str]] = RANK_EXCLUDED_PAIRS,
) -> DataFrame:
    """Most frequent known damage label per known state, ties kept.

    The ``exclude`` pairs are dropped after ranking, and no runner-up is
    promoted in their place, so a state may vanish.
    """
    rows = damage.where(
        known("state") & known("damage_type") & not_in_labels("damage_type", excluded_labels)
    )
    counts = rows.groupBy("state", F.col("damage_type").alias("category")).count()
    return top_states(counts, exclude)


def top_states(counts: DataFrame, exclude: Sequence[Sequence[str]] = RANK_EXCLUDED_PAIRS) -> DataFrame:
    """From (state, category, count) rows keep each state's top count, then drop ``exclude``."""
    best = top_per_group(counts, ["state"], "count")
    return exclude_pairs(best, ["state", "category"], exclude).select("state", "count", "category")


def top_category_by_state_icons(damage: DataFrame, icons: DataFrame) -> DataFrame:
    """:func:`top_category_by_state` with labels replaced by icon addresses where known."""
    return recode(top_category_by_state(damage), "category", icons, "category", "icon_url").select(
        "state", "count", "category"
    )
