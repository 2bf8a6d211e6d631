"""Analyses that combine both report tables, or reports with tweets, by place."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormlens.functions import in_labels, known, mentions_any, trim_space
from stormlens.plans.damage import people_count
from stormlens.schema import FATAL, SHELTER, SIGHTING, TRANSPORT_WORDS, WARNING


def place_advice_profile(
    advice: DataFrame, damage: DataFrame, words: Sequence[str] = TRANSPORT_WORDS
) -> DataFrame:
    """Per known place: sighting, warning, shelter and transport counts, and fatal casualties.

    Both tables are projected to one shape and stacked, so a single
    aggregation (with map-side combine) replaces a join of two aggregates.
    """
    label = F.col("advice_type")
    a = advice.where(known("place")).select(
        "place",
        (label == SIGHTING).cast("int").alias("s"),
        (label == WARNING).cast("int").alias("w"),
        (label == SHELTER).cast("int").alias("h"),
        mentions_any("tweet", words).cast("int").alias("t"),
        F.lit(None).cast("int").alias("fatal"),
    )
    d = damage.where(known("place")).select(
        "place",
        F.lit(0).alias("s"),
        F.lit(0).alias("w"),
        F.lit(0).alias("h"),
        F.lit(0).alias("t"),
        F.when(in_labels("damage_type", FATAL), people_count(damage)).alias("fatal"),
    )
    return (
        a.unionByName(d)
        .groupBy("place")
        .agg(
            F.coalesce(F.sum("s"), F.lit(0)).cast("long").alias("sightings"),
            F.coalesce(F.sum("w"), F.lit(0)).cast("long").alias("warnings"),
            F.coalesce(F.sum("h"), F.lit(0)).cast("long").alias("shelters"),
            F.coalesce(F.sum("t"), F.lit(0)).cast("long").alias("transport"),
            F.sum("fatal").cast("long").alias("fatal_people"),
        )
    )


def place_coordinate_spread(advice: DataFrame, damage: DataFrame) -> DataFrame:
    """How far the geocodes of each known place disagree across both tables."""
    cols = ["place", "latitude", "longitude"]
    rows = advice.where(known("place")).select(*cols).unionByName(
        damage.where(known("place")).select(*cols)
    )
    has_point = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    lat = F.when(has_point, F.col("latitude"))
    lon = F.when(has_point, F.col("longitude"))
    return rows.groupBy("place").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(lat, lon).alias("coordinates"),
        F.count(F.when(~has_point, 1)).alias("missing"),
        (F.max(lat) - F.min(lat)).alias("lat_span"),
        (F.max(lon) - F.min(lon)).alias("lon_span"),
    )


def fill_missing_coordinates(damage: DataFrame, tweets: DataFrame) -> DataFrame:
    """Damage reports with coordinates, from the source tweet where the report has none.

    Only reports lacking coordinates and carrying a tweet id take part in
    the join; the rest pass straight through. That keeps the many NULL
    tweet ids (which would all hash to one shuffle partition) out of the
    join, and leaves the tweet side deduplicated to one point per tweet.
    """
    has_point = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    as_reported = damage.where(has_point | F.col("tweet_id").isNull()).select(
        "unit_id",
        "tweet_id",
        F.when(has_point, F.col("latitude")).alias("latitude"),
        F.when(has_point, F.col("longitude")).alias("longitude"),
        F.when(has_point, F.lit("report")).alias("source"),
    )
    # Copies of a tweet are identical, so per-column minima come from one
    # row; plain minima keep the aggregation hash-based.
    points = (
        tweets.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col("tweet_id").isNotNull())
        .groupBy("tweet_id")
        .agg(F.min("latitude").alias("_lat"), F.min("longitude").alias("_lon"))
    )
    looked_up = (
        damage.where(~has_point & F.col("tweet_id").isNotNull())
        .select("unit_id", "tweet_id")
        .join(points, "tweet_id", "left")
        .select(
            "unit_id",
            "tweet_id",
            F.col("_lat").alias("latitude"),
            F.col("_lon").alias("longitude"),
            F.when(F.col("_lat").isNotNull(), F.lit("tweet")).alias("source"),
        )
    )
    return as_reported.unionByName(looked_up)


def report_tweet_coverage(advice: DataFrame, damage: DataFrame, tweets: DataFrame) -> DataFrame:
    """How many labelled reports trace back to a collected tweet, and to a located one.

    Per report table: ``rows``; ``with_tweet_id``, reports naming a tweet;
    ``matched``, those whose tweet is in the collection; ``located``, those
    whose collected tweet has coordinates.

    Both sides are reduced to one row per tweet id before they meet (reports
    carry a count per table), with map-side combining, so a tweet judged by
    many units, or the many reports without a tweet id, collapse to a single
    row and cannot skew the join. The per-tweet report counts come out
    partitioned by tweet id, which is what the join needs.
    """
    sources = ("advice", "damage")
    has_point = (F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).cast("int")
    collected = tweets.where(F.col("tweet_id").isNotNull()).groupBy("tweet_id").agg(
        F.max(has_point).alias("_located")
    )
    reports = advice.select("tweet_id", F.lit("advice").alias("source")).unionByName(
        damage.select("tweet_id", F.lit("damage").alias("source"))
    )
    per_tweet = reports.groupBy("tweet_id").agg(
        *[F.count(F.when(F.col("source") == s, 1)).alias(s) for s in sources]
    )
    joined = per_tweet.join(collected.withColumn("_found", F.lit(1)), "tweet_id", "left")
    named = F.col("tweet_id").isNotNull()
    found = F.col("_found").isNotNull()
    located = F.coalesce(F.col("_located"), F.lit(0)) == 1
    totals = joined.agg(*[
        agg
        for s in sources
        for agg in (
            F.sum(s).alias(f"{s}_rows"),
            F.sum(F.when(named, F.col(s))).alias(f"{s}_named"),
            F.sum(F.when(found, F.col(s))).alias(f"{s}_found"),
            F.sum(F.when(located, F.col(s))).alias(f"{s}_located"),
        )
    ])
    entries = F.array(*[
        F.struct(
            F.lit(s).alias("source"),
            F.col(f"{s}_rows").alias("rows"),
            F.col(f"{s}_named").alias("with_tweet_id"),
            F.col(f"{s}_found").alias("matched"),
            F.col(f"{s}_located").alias("located"),
        )
        for s in sources
    ])
    counts = ["rows", "with_tweet_id", "matched", "located"]
    return (
        totals.select(F.explode(entries).alias("e"))
        .where(F.col("e.rows") > 0)
        .select("e.source", *[F.coalesce(F.col(f"e.{c}"), F.lit(0)).cast("long").alias(c) for c in counts])
    )


def place_states(damage: DataFrame) -> DataFrame:
    """Each known place's state, as most often given by damage reports at that place name.

    Ties go to the smaller state name. One row per place that has a known
    state on at least one report.
    """
    votes = damage.where(known("place") & known("state")).groupBy("place", "state").count()
    best = votes.groupBy("place").agg(
        F.min(F.struct((-F.col("count")).alias("c"), F.col("state").alias("s"))).alias("_b")
    )
    return best.select("place", F.col("_b.s").alias("state"))


def advice_counts_by_state(advice: DataFrame, damage: DataFrame) -> DataFrame:
    """Advice reports per (state, raw advice label), states taken from damage reports by place.

    Advice reports carry no state; a known place inherits the state that
    damage reports give it most often (:func:`place_states`). Advice rows
    at places without a state are left out. Reports are counted per place and
    label before the join, so a popular place is a few rows in it.
    """
    counts = advice.where(known("place")).groupBy("place", F.col("advice_type").alias("category")).count()
    return (
        counts.join(place_states(damage), "place")
        .groupBy("state", "category")
        .agg(F.sum("count").alias("count"))
    )


def place_directory(advice: DataFrame, damage: DataFrame) -> DataFrame:
    """One entry per place: its spellings in both report tables, its usual name, point and state, and its reports.

    Names that differ only in case or in white space around them are one place.
    What most distinct units say is taken as usual; ties go to the smallest
    value. States come from damage reports alone. What a unit says of a place is
    gathered first, so that only one row for each of them is shuffled. Units are
    then counted per value, so a place with many reports does not fill one task.
    """
    columns = ("unit_id", "place", "latitude", "longitude")
    rows = damage.select(F.lit("damage").alias("kind"), *columns, "state").unionByName(
        advice.select(F.lit("advice").alias("kind"), *columns, F.lit(None).cast("string").alias("state"))
    )
    name = trim_space("place")
    has_point = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    units = rows.where(known("place") & (name != "")).groupBy(F.lower(name).alias("key"), "kind", "unit_id").agg(
        F.collect_set("place").alias("spellings"),
        F.collect_set(F.when(has_point, F.struct("latitude", "longitude"))).alias("points"),
        F.collect_set(F.when(known("state"), F.col("state"))).alias("states"),
    )
    nothing = F.struct(F.lit(None).cast("double").alias("latitude"), F.lit(None).cast("double").alias("longitude"))
    said = lambda what, text=F.lit(None), at=nothing: F.struct(F.lit(what).alias("what"), text.cast("string").alias("text"), at.alias("point"))
    facts = F.concat(
        F.array(said("report")),
        F.transform("spellings", lambda text: said("spelling", text)),
        F.transform(F.array_distinct(F.transform("spellings", trim_space)), lambda text: said("name", text)),
        F.transform(F.array_distinct("points"), lambda at: said("point", at=at)),  # 0.0 and -0.0 are one place
        F.transform("states", lambda text: said("state", text)),
    )
    counts = units.select("key", "unit_id", F.explode(facts).alias("fact")).groupBy("key", "fact").agg(F.count("unit_id").alias("units"))
    usual = lambda what: F.min(F.when(F.col("fact.what") == what, F.struct(-F.col("units"), F.col("fact").alias("fact"))))["fact"]
    places = counts.groupBy("key").agg(
        usual("name").alias("name"), usual("point").alias("at"), usual("state").alias("in"),
        F.array_sort(F.collect_set(F.when(F.col("fact.what") == "spelling", F.col("fact.text")))).alias("spellings"),
        F.max(F.when(F.col("fact.what") == "report", F.col("units"))).alias("reports"),
    )
    return places.select(
        F.col("name.text").alias("place"), "spellings", "at.point.latitude", "at.point.longitude", F.col("in.text").alias("state"), "reports"
    )
