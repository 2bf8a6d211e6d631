"""Analyses of the raw geotagged tweet collection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormlens.functions import grid_cell


def _cells(tweets: DataFrame) -> DataFrame:
    return tweets.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).withColumns(
        {"cell_lat": grid_cell("latitude"), "cell_lon": grid_cell("longitude")}
    )


def geo_tweet_grid_counts(tweets: DataFrame) -> DataFrame:
    """Rows, distinct tweets and distinct users per one-degree cell."""
    return _cells(tweets).groupBy("cell_lat", "cell_lon").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("tweet_id").alias("tweets"),
        F.count_distinct("user_handle").alias("users"),
    )
