"""Streaming analyses whose final state equals the batch analysis.

Each function starts (or resumes) one query over ``source_dir`` with its
checkpoint in ``state_dir``, processes every file available now, and
returns the current result as a batch DataFrame. Run it again later and it
picks up only the files that arrived since.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormlens.functions import hour_of, known, not_in_labels, whole_seconds_between
from stormlens.operators import bucket_totals, stack_metrics
from stormlens.plans.advice import places_with_label
from stormlens.plans.damage import people_count, top_states
from stormlens.schema import (
    ADVICE_SCHEMA,
    CASUALTY_BUCKETS,
    DAMAGE_SCHEMA,
    GEO_TWEETS_SCHEMA,
    RANK_EXCLUDED,
    SIGHTING,
)
from stormlens.streaming.sinks import append_changes, latest_rows, read_appended
from stormlens.streaming.sources import read_stream

LATE_SECONDS = 3600


def _run_to_end(
    stream: DataFrame,
    state_dir: str,
    name: str,
    output_mode: str,
    batch_function: Callable[[DataFrame, int], None] | None = None,
    path: str | None = None,
) -> None:
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{state_dir}/checkpoint/{name}")
        .trigger(availableNow=True)
    )
    if batch_function is not None:
        writer = writer.foreachBatch(batch_function)
    else:
        writer = writer.format("parquet").option("path", path)
    writer.start().awaitTermination()


def _current(stream: DataFrame, state_dir: str, name: str, keys: list[str]) -> DataFrame:
    """Run an aggregation to the end of what has arrived and return its current rows."""
    changes = f"{state_dir}/changes/{name}"
    _run_to_end(stream, state_dir, name, "update", batch_function=append_changes(changes))
    return latest_rows(stream.sparkSession, changes, keys, stream.schema)


def _source(spark, source_dir, schema, pattern, max_files):
    return read_stream(spark, source_dir, schema, pattern, max_files)


def stream_advice_counts(
    spark: SparkSession, source_dir: str, state_dir: str,
    file_pattern: str = "*.parquet", max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running count of advice reports per raw label."""
    advice = _source(spark, source_dir, ADVICE_SCHEMA, file_pattern, max_files_per_trigger)
    counts = advice.groupBy(F.col("advice_type").alias("category")).count()
    return _current(counts, state_dir, "advice_counts", ["category"])


def stream_casualty_totals(
    spark: SparkSession, source_dir: str, state_dir: str,
    file_pattern: str = "*.parquet", max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running dead, injured and missing totals as (category, count) rows."""
    damage = _source(spark, source_dir, DAMAGE_SCHEMA, file_pattern, max_files_per_trigger)
    wide = bucket_totals(damage, "damage_type", people_count(damage), CASUALTY_BUCKETS)
    current = _current(wide, state_dir, "casualty_totals", [])
    return stack_metrics(current, list(CASUALTY_BUCKETS))


def stream_sighting_places(
    spark: SparkSession, source_dir: str, state_dir: str,
    file_pattern: str = "*.parquet", max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The sighting map, one point per known place, kept current."""
    advice = _source(spark, source_dir, ADVICE_SCHEMA, file_pattern, max_files_per_trigger)
    places = places_with_label(advice, SIGHTING)
    return _current(places, state_dir, "sighting_places", ["place"])


def stream_top_category_by_state(
    spark: SparkSession, source_dir: str, state_dir: str,
    file_pattern: str = "*.parquet", max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The per-state top damage label, from running (state, label) counts."""
    damage = _source(spark, source_dir, DAMAGE_SCHEMA, file_pattern, max_files_per_trigger)
    counts = (
        damage.where(known("state") & known("damage_type") & not_in_labels("damage_type", RANK_EXCLUDED))
        .groupBy("state", F.col("damage_type").alias("category"))
        .count()
    )
    current = _current(counts, state_dir, "state_label_counts", ["state", "category"])
    return top_states(current)


def stream_hourly_tweet_counts(
    spark: SparkSession, source_dir: str, state_dir: str,
    file_pattern: str = "*.parquet", max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Rows and distinct tweets per UTC hour of posting, late arrivals included.

    One query keeps a count per hour and tweet, so rows and tweets always
    come from the same files. Hours already emitted are updated when late
    rows come.
    """
    tweets = _source(spark, source_dir, GEO_TWEETS_SCHEMA, file_pattern, max_files_per_trigger)
    copies = tweets.groupBy(hour_of("posted_at").alias("hour"), "tweet_id").agg(F.count(F.lit(1)).alias("rows"))
    return _per_hour(_current(copies, state_dir, "hourly_copies", ["hour", "tweet_id"]))


def _per_hour(copies: DataFrame) -> DataFrame:
    """Rows and distinct tweets per hour from counts per (hour, tweet_id)."""
    return copies.groupBy("hour").agg(F.sum("rows").alias("rows"), F.count_distinct("tweet_id").alias("tweets"))


def stream_hourly_tweet_counts_watermarked(
    spark: SparkSession, source_dir: str, state_dir: str,
    file_pattern: str = "*.parquet", max_files_per_trigger: int | None = None,
    allowance_hours: int = 2,
) -> DataFrame:
    """Hourly tweet rows and distinct tweets, each hour closed ``allowance_hours`` after its end.

    A row counts only if it was received before its hour closed, however the
    deliveries are cut into batches. The watermark waits an hour longer than
    that, so it never drops a row that counts; it writes each hour once and
    keeps the state bounded. Hours that the watermark has not passed are not
    in the result yet.
    """
    tweets = _source(spark, source_dir, GEO_TWEETS_SCHEMA, file_pattern, max_files_per_trigger)
    closes = hour_of("posted_at") + F.expr(f"INTERVAL {int(allowance_hours) + 1} HOURS")
    timely = tweets.where(F.col("received_at") < closes).withWatermark("posted_at", f"{int(allowance_hours) + 1} hours")
    copies = timely.groupBy(F.window("posted_at", "1 hour"), "tweet_id").agg(F.count(F.lit(1)).alias("rows"))
    closed = copies.select(F.col("window.start").alias("hour"), "tweet_id", "rows")
    path = f"{state_dir}/output/hourly_closed"
    _run_to_end(closed, state_dir, "hourly_closed", "append", path=path)
    return _per_hour(read_appended(spark, path, closed.schema))


def stream_late_tweets(
    spark: SparkSession, source_dir: str, state_dir: str,
    file_pattern: str = "*.parquet", max_files_per_trigger: int | None = None,
    late_seconds: int = LATE_SECONDS,
) -> DataFrame:
    """Tweets received more than ``late_seconds`` after posting, appended once each."""
    tweets = _source(spark, source_dir, GEO_TWEETS_SCHEMA, file_pattern, max_files_per_trigger)
    delay = whole_seconds_between("posted_at", "received_at")
    flagged = tweets.select("tweet_id", "posted_at", "received_at", delay.alias("delay_seconds")).where(
        F.col("delay_seconds") > late_seconds
    )
    path = f"{state_dir}/output/late_tweets"
    _run_to_end(flagged, state_dir, "late_tweets", "append", path=path)
    return read_appended(spark, path, flagged.schema)


def stream_dedupe_geo_tweets(
    spark: SparkSession, source_dir: str, state_dir: str,
    file_pattern: str = "*.parquet", max_files_per_trigger: int | None = None,
) -> DataFrame:
    """First copy of each tweet, appended once; seen ids persist in the checkpoint.

    The state holds every tweet id seen. For long-running jobs use the
    RocksDB state store (``spark.sql.streaming.stateStore.providerClass``)
    so that state lives on local disk instead of the executor heap.
    """
    tweets = _source(spark, source_dir, GEO_TWEETS_SCHEMA, file_pattern, max_files_per_trigger)
    firsts = tweets.dropDuplicates(["tweet_id"])
    path = f"{state_dir}/output/first_copies"
    _run_to_end(firsts, state_dir, "first_copies", "append", path=path)
    return read_appended(spark, path, GEO_TWEETS_SCHEMA)
