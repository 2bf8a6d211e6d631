"""Approximate analyses with stated error bounds, for fast dashboards at scale.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``, Apache
DataSketches), quantiles use Spark's Greenwald-Khanna summaries
(``percentile_approx``), and heavy hitters use a frequent-items sketch
(``approx_top_k``), so no step holds more than a bounded summary
per task. The HLL sketches are one binary buffer each, which keeps the
aggregation compact, and they stay close to exact at small cardinalities.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormlens.functions import grid_cell, in_labels, known
from stormlens.operators import stack_metrics
from stormlens.plans.damage import people_count
from stormlens.schema import ASSET_WORDS, DAMAGE_LABELS, STRUCTURAL

# Log2 of the HLL sketch size: 2^14 buckets, relative standard error about 0.8%.
HLL_LG_K = 14
# Rank accuracy of the quantile summaries: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct(c: F.Column | str, lg_k: int = HLL_LG_K) -> F.Column:
    """HLL estimate of the distinct non-NULL values of ``c`` (0 when there are none)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k))


def approx_asset_mentions(
    damage: DataFrame, words: Sequence[str] = ASSET_WORDS, lg_k: int = HLL_LG_K
) -> DataFrame:
    """Estimated distinct units per asset keyword among infrastructure reports."""
    rows = damage.where(in_labels("damage_type", STRUCTURAL) & known("asset"))
    wide = rows.agg(*[
        approx_distinct(F.when(F.col("asset").contains(w), F.col("unit_id")), lg_k).alias(w) for w in words
    ])
    return stack_metrics(wide, list(words))


def approx_casualty_quantiles(
    damage: DataFrame, labels: Sequence[str] = DAMAGE_LABELS, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate median and 90th percentile of casualty counts per damage label."""
    rows = damage.select("damage_type", people_count(damage).alias("people")).where(
        in_labels("damage_type", labels) & F.col("people").isNotNull()
    )
    q = F.percentile_approx("people", [0.5, 0.9], accuracy)
    return rows.groupBy("damage_type").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "damage_type", "n", F.col("_q")[0].cast("int").alias("median"), F.col("_q")[1].cast("int").alias("p90")
    )


def approx_grid_distinct_users(tweets: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct posting users per one-degree cell."""
    rows = tweets.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return rows.groupBy(grid_cell("latitude").alias("cell_lat"), grid_cell("longitude").alias("cell_lon")).agg(
        approx_distinct("user_handle", lg_k).alias("users")
    )


def approx_place_heavy_hitters(
    damage: DataFrame, support: float = 0.01, error: float = 0.0005
) -> DataFrame:
    """Known places holding at least ``support`` of all damage rows, in one pass.

    A frequent-items sketch of bounded size, merged across partitions,
    overestimates a share by at most ``error``. So every place at or above
    ``support`` is returned, and none below ``support - error``.
    """
    if not 0 < error < support <= 1:
        raise ValueError("need 0 < error < support <= 1")
    tracked = math.ceil(5 / error)
    place = F.when(known("place"), F.col("place"))
    sketched = damage.select(place.alias("place")).agg(
        F.expr(f"approx_top_k(place, {math.ceil(2 / support)}, {tracked})").alias("top"), F.count(F.lit(1)).alias("n")
    )
    shares = sketched.select(F.explode("top").alias("top"), "n").select(
        F.col("top.item").alias("place"), (F.col("top.count") / F.col("n")).alias("share")
    )
    return shares.where(F.col("place").isNotNull() & (F.col("share") >= support))
