"""Physical plan checks: built-in expressions only, pushed-down filters, one scan."""

from __future__ import annotations

from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from stormlens import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")

EXACT = [
    "advice_counts", "sighting_places", "top_sighting_place", "warned_and_sighted", "transport_places",
    "casualty_totals", "casualties_by_place", "top_casualty_place", "asset_mentions", "top_category_by_state",
    "place_advice_profile", "fill_missing_coordinates", "missing_value_audit", "label_vocabulary_audit",
]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", EXACT)
def test_no_python_in_exact_analyses(spark, sf0001, name):
    text = plan(getattr(jobs, name)(spark, sf0001))
    assert not any(node in text for node in PYTHON_NODES)


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    text = plan(jobs.sighting_places(spark, sf0001))
    assert "PushedFilters: [IsNotNull(advice_type), EqualTo(advice_type,A hurricane sighting has been reported)" in text
    assert "ReadSchema: struct<advice_type:string,place:string,latitude:double,longitude:double>" in text


@pytest.mark.parametrize("name", ["casualty_totals", "casualties_by_place", "asset_mentions", "top_category_by_state"])
def test_one_scan(spark, sf0001, name):
    assert plan(getattr(jobs, name)(spark, sf0001)).count("FileScan parquet") == 1


def test_point_per_place_is_combined_map_side(spark, sf0001):
    text = plan(jobs.sighting_places(spark, sf0001))
    assert "partial_min" in text


def test_place_directory_shuffles_reports_before_it_takes_them_apart(spark, sf0001):
    from stormlens.plans.places import place_directory
    from stormlens.sources import read_table

    text = plan(place_directory(read_table(spark, sf0001, "advice_reports"), read_table(spark, sf0001, "damage_reports")))
    above, below = text.rsplit("Exchange hashpartitioning", 1)
    assert "Generate explode" in above and "Generate explode" not in below


@contextmanager
def settings(spark, values):
    old = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def hot_key_tables(spark, n=60000):
    """Made-up reports where one tweet id holds a third of the rows, and one tweet per report."""
    from stormlens.schema import ADVICE_SCHEMA, DAMAGE_SCHEMA

    others = {
        f.name: F.lit(None).cast(f.dataType) for f in DAMAGE_SCHEMA.fields if f.name not in ("unit_id", "tweet_id")
    }
    damage = spark.range(n).select(
        F.col("id").alias("unit_id"),
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id")).alias("tweet_id"),
        *[c.alias(name) for name, c in others.items()],
    ).select(*[f.name for f in DAMAGE_SCHEMA.fields])
    tweets = spark.range(n).select(
        F.col("id").alias("tweet_id"), F.current_timestamp().alias("posted_at"),
        F.current_timestamp().alias("received_at"), F.lit("u").alias("user_handle"), F.lit("en").alias("lang"),
        F.lit("t").alias("text"), F.lit(1.0).alias("latitude"), F.lit(2.0).alias("longitude"),
        F.lit(None).cast("string").alias("place"),
    )
    return spark.createDataFrame([], ADVICE_SCHEMA), damage, tweets


SKEW_TEST_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_hot_tweet_is_split_or_collapsed(spark):
    from stormlens.plans.places import fill_missing_coordinates, report_tweet_coverage

    advice, damage, tweets = hot_key_tables(spark)
    with settings(spark, SKEW_TEST_SETTINGS):
        filled = fill_missing_coordinates(damage, tweets)
        assert len(filled.collect()) == 60000
        assert "SortMergeJoin(skew=true)" in plan(filled)
        coverage = report_tweet_coverage(advice, damage, tweets)
        assert [tuple(r) for r in coverage.collect()] == [("damage", 60000, 60000, 60000, 60000)]
        text = plan(coverage)
        assert text.index("partial_count") > text.index("Exchange hashpartitioning(tweet_id")
