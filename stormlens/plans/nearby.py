"""Distances on the map: open shelters and people near damage, and how far people moved."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stormlens.functions import day_of, grid_cell, known, not_in_labels
from stormlens.functions.geo import great_circle_km
from stormlens.functions.time import hour_of
from stormlens.operators.nearby import count_people_near, nearest_target
from stormlens.schema import NOT_DAMAGE, SHELTER, UNSPECIFIED

POINT = ("latitude", "longitude")


def _dated_points(rows: DataFrame) -> DataFrame:
    """Rows with a point and a day of posting, added as ``day``."""
    present = F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col("posted_at").isNotNull()
    return rows.where(present).withColumn("day", day_of("posted_at"))


def _damage_found() -> Column:
    """Reports with a known label that says damage was done."""
    return known("damage_type") & not_in_labels("damage_type", (NOT_DAMAGE, UNSPECIFIED))


def nearest_open_shelters(advice: DataFrame, damage: DataFrame) -> DataFrame:
    """For each damaged place and day, the nearest place with a shelter reported open that day.

    One row per distinct (place, latitude, longitude, day) of damage reports at
    known places. The shelter's columns are NULL on days without one. Equal
    distances go to the smallest place name, then point.
    """
    damaged = _dated_points(damage.where(_damage_found() & known("place"))).select("place", *POINT, "day").distinct()
    open_ = _dated_points(advice.where((F.col("advice_type") == SHELTER) & known("place"))).select("day", *POINT, F.col("place").alias("shelter"))
    found = nearest_target(damaged, open_, "day", "shelter")
    return damaged.join(found, ["day", *POINT], "left").select(
        "place", *POINT, "day", "target.shelter",
        F.col("target.latitude").alias("shelter_latitude"), F.col("target.longitude").alias("shelter_longitude"),
        F.col("target.km").alias("distance_km"),
    )


def local_witnesses(damage: DataFrame, tweets: DataFrame, radius_km: float = 10.0) -> DataFrame:
    """Reports per damage location and day, and how many people tweeted within ``radius_km`` of it that day."""
    located = _dated_points(damage.where(_damage_found())).groupBy(*POINT, "day").agg(F.count_distinct("unit_id").alias("reports"))
    near = count_people_near(located, _dated_points(tweets), "day", "user_handle", radius_km)
    return located.join(near, ["day", *POINT], "left").select(*POINT, "day", "reports", F.coalesce("n", F.lit(0)).cast("long").alias("users"))


def evacuation_flows(tweets: DataFrame, distance_km: float = 50.0) -> DataFrame:
    """How many people moved between one-degree map cells each day, told by their successive tweets.

    A tweet is a move if it was posted at least ``distance_km`` away from its
    user's tweet before, however long ago that was. Tweets are put in order hour
    by hour, so that a user who never stops posting does not fill one task; the
    first of an hour follows the last of the user's hour before.
    """
    once = _dated_points(tweets.where("user_handle IS NOT NULL")).dropDuplicates(["tweet_id"])
    seen = once.select("user_handle", "day", hour_of("posted_at").alias("hour"), F.struct("posted_at", "tweet_id", *POINT).alias("tweet"))
    hours = seen.groupBy("user_handle", "hour").agg(F.max("tweet").alias("last"))
    earlier = F.lag("last").over(Window.partitionBy("user_handle").orderBy("hour"))
    hours = hours.select("user_handle", "hour", earlier.alias("earlier"))
    same_hour = F.lag("tweet").over(Window.partitionBy("user_handle", "hour").orderBy("tweet.posted_at", "tweet.tweet_id"))
    steps = seen.withColumn("same_hour", same_hour).join(hours, ["user_handle", "hour"]).withColumn("before", F.coalesce("same_hour", "earlier"))
    moves = steps.where("before IS NOT NULL").where(great_circle_km("before.latitude", "before.longitude", "tweet.latitude", "tweet.longitude") >= distance_km)
    cells = [grid_cell(f"{tweet}.{c}").alias(f"{end}_{c[:3]}") for end, tweet in (("from", "before"), ("to", "tweet")) for c in POINT]
    return moves.groupBy("day", *cells).agg(
        F.count("*").alias("moves"), F.count_distinct("user_handle").alias("users")
    )
