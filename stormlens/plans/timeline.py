"""Time series of reports by UTC hour or day of posting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormlens.functions import day_of, hour_of, hours_between, known
from stormlens.operators import bucket_totals
from stormlens.plans.damage import people_count
from stormlens.schema import CASUALTY_BUCKETS, SIGHTING, WARNING

LATE_LABEL_HOURS = 168.0


def hourly_advice_counts(advice: DataFrame) -> DataFrame:
    """Advice reports per raw label per UTC hour of posting."""
    return (
        advice.where(F.col("posted_at").isNotNull())
        .groupBy(F.col("advice_type").alias("category"), hour_of("posted_at").alias("hour"))
        .count()
    )


def hourly_damage_counts(damage: DataFrame) -> DataFrame:
    """Damage reports per raw label per UTC hour of posting."""
    return (
        damage.where(F.col("posted_at").isNotNull())
        .groupBy(F.col("damage_type").alias("category"), hour_of("posted_at").alias("hour"))
        .count()
    )


def daily_casualty_totals(
    damage: DataFrame, buckets: Mapping[str, Sequence[str]] = CASUALTY_BUCKETS
) -> DataFrame:
    """Dead, injured and missing totals per UTC day of posting."""
    rows = damage.where(F.col("posted_at").isNotNull()).withColumn("day", day_of("posted_at"))
    return bucket_totals(rows, "damage_type", people_count(damage), buckets, keys=["day"])


def label_latency_by_day(
    advice: DataFrame, damage: DataFrame, late_hours: float = LATE_LABEL_HOURS
) -> DataFrame:
    """How long labels took after posting, per table and UTC day of posting."""
    def delays(df: DataFrame, source: str) -> DataFrame:
        return df.where(F.col("posted_at").isNotNull()).select(
            F.lit(source).alias("source"),
            day_of("posted_at").alias("day"),
            hours_between("posted_at", "judged_at").alias("delay"),
        )

    rows = delays(advice, "advice").unionByName(delays(damage, "damage"))
    return rows.groupBy("source", "day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("delay") > late_hours, 1)).alias("late_rows"),
        F.max("delay").alias("max_delay_hours"),
    )


def warning_lead_time(advice: DataFrame) -> DataFrame:
    """Per known place with both a warning and a sighting: the first of each and the lead in hours.

    ``lead_hours`` is the first sighting minus the first warning; positive
    means the place was warned before the storm was sighted there. One
    aggregation per place, combined map-side.
    """
    label = F.col("advice_type")
    firsts = (
        advice.where(known("place") & F.col("posted_at").isNotNull() & label.isin(WARNING, SIGHTING))
        .groupBy("place")
        .agg(
            F.min(F.when(label == WARNING, F.col("posted_at"))).alias("first_warning"),
            F.min(F.when(label == SIGHTING, F.col("posted_at"))).alias("first_sighting"),
        )
        .where(F.col("first_warning").isNotNull() & F.col("first_sighting").isNotNull())
    )
    return firsts.withColumn("lead_hours", hours_between("first_warning", "first_sighting"))
