"""Streaming views resume from their checkpoints without losing or repeating rows.

Each test delivers a table in parts: the first part, then a run, then the
rest, then another run. The final view must equal the batch analysis.
"""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

from stormlens.plans import advice as A
from stormlens.plans import damage as D
from stormlens.sources import read_table
from stormlens.streaming import append_changes, latest_rows
from stormlens.streaming import views as S
from tests.compare import as_multiset


def deliver(table_path: str, landing: str, parts: range, total: int) -> None:
    """Write slices ``parts`` (of ``total``) of the table into ``landing``."""
    t = pq.read_table(table_path)
    size = -(-t.num_rows // total)
    for i in parts:
        pq.write_table(t.slice(i * size, size), os.path.join(landing, f"part-{i:03d}.parquet"))


@pytest.fixture()
def dirs():
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    state = tempfile.mkdtemp(prefix="state-", dir="/tmp")
    return landing, state


def batch_of(analysis, table):
    return lambda spark, d: analysis(read_table(spark, d, table))


CASES = [
    ("stream_advice_counts", "advice_reports", batch_of(A.advice_counts, "advice_reports")),
    ("stream_casualty_totals", "damage_reports", batch_of(D.casualty_totals, "damage_reports")),
    ("stream_sighting_places", "advice_reports", batch_of(A.sighting_places, "advice_reports")),
    ("stream_top_category_by_state", "damage_reports", batch_of(D.top_category_by_state, "damage_reports")),
]


@pytest.mark.parametrize("name,table,batch", CASES)
def test_resume_equals_batch(spark, odd, dirs, name, table, batch):
    landing, state = dirs
    view = getattr(S, name)
    deliver(f"{odd}/{table}.parquet", landing, range(0, 1), 3)
    first = view(spark, landing, state)
    assert first.count() > 0
    deliver(f"{odd}/{table}.parquet", landing, range(1, 3), 3)
    final = view(spark, landing, state, max_files_per_trigger=1)
    assert as_multiset(final.collect()) == as_multiset(batch(spark, odd).collect())


def test_hourly_counts_update_emitted_hours(spark, odd, dirs):
    landing, state = dirs
    deliver(f"{odd}/geo_tweets.parquet", landing, range(0, 2), 4)
    S.stream_hourly_tweet_counts(spark, landing, state)
    deliver(f"{odd}/geo_tweets.parquet", landing, range(2, 4), 4)
    got = {r["hour"]: (r["rows"], r["tweets"]) for r in S.stream_hourly_tweet_counts(spark, landing, state).collect()}
    pdf = read_table(spark, odd, "geo_tweets").toPandas()
    pdf["hour"] = pdf["posted_at"].dt.floor("h").dt.tz_localize(None)
    want = {h: (len(g), g["tweet_id"].nunique()) for h, g in pdf.groupby("hour")}
    assert {k.replace(tzinfo=None): v for k, v in got.items()} == want


def test_dedupe_across_restart(spark, odd, dirs):
    landing, state = dirs
    deliver(f"{odd}/geo_tweets.parquet", landing, range(0, 1), 2)
    S.stream_dedupe_geo_tweets(spark, landing, state)
    deliver(f"{odd}/geo_tweets.parquet", landing, range(1, 2), 2)
    out = S.stream_dedupe_geo_tweets(spark, landing, state).toPandas()
    ids = read_table(spark, odd, "geo_tweets").select("tweet_id").distinct().count()
    assert out["tweet_id"].is_unique and len(out) == ids


def test_late_tweets_not_repeated_after_rerun(spark, odd, dirs):
    landing, state = dirs
    deliver(f"{odd}/geo_tweets.parquet", landing, range(0, 1), 2)
    S.stream_late_tweets(spark, landing, state)
    deliver(f"{odd}/geo_tweets.parquet", landing, range(1, 2), 2)
    S.stream_late_tweets(spark, landing, state)
    got = Counter(tuple(r) for r in S.stream_late_tweets(spark, landing, state).collect())
    pdf = read_table(spark, odd, "geo_tweets").toPandas()
    delay = (pdf["received_at"] - pdf["posted_at"]).dt.total_seconds() // 1
    late = pdf[delay > 3600]
    assert sum(got.values()) == len(late)


def test_watermarked_counts_close_hours(spark, sf0001, dirs):
    landing, state = dirs
    deliver(f"{sf0001}/geo_tweets.parquet", landing, range(0, 1), 1)
    got = S.stream_hourly_tweet_counts_watermarked(spark, landing, state).collect()
    table = read_table(spark, sf0001, "geo_tweets")
    assert 0 < sum(r["rows"] for r in got) <= table.count()
    assert 0 < sum(r["tweets"] for r in got) <= table.select("tweet_id").distinct().count()
    assert all(r["tweets"] <= r["rows"] for r in got)


def test_current_rows_are_the_latest_per_key(spark, dirs):
    path, schema = f"{dirs[1]}/changes", T.StructType().add("k", "string").add("n", "long")
    current = lambda keys=("k",): sorted(map(tuple, latest_rows(spark, path, keys, schema).collect()), key=repr)
    assert current() == current(()) == []
    write = append_changes(path)
    # The last batch is written twice, as after a failure.
    for batch_id, rows in enumerate([[("a", 1), (None, 1)], [("a", 2)], [("b", 1)], [("a", 5)], [("b", 7)]]):
        write(spark.createDataFrame(rows, schema), batch_id)
    write(spark.createDataFrame([("b", 7)], schema), 4)
    assert current() == sorted([("a", 5), ("b", 7), (None, 1)], key=repr)
    assert current(()) == [("b", 7)]


STREAMS = {
    "stream_advice_counts": "advice_reports", "stream_casualty_totals": "damage_reports",
    "stream_sighting_places": "advice_reports", "stream_top_category_by_state": "damage_reports",
    "stream_hourly_tweet_counts": "geo_tweets", "stream_hourly_tweet_counts_watermarked": "geo_tweets",
    "stream_late_tweets": "geo_tweets", "stream_dedupe_geo_tweets": "geo_tweets",
}


@pytest.mark.parametrize("name", STREAMS)
def test_a_table_of_part_files_streams_like_one_file(spark, odd, dirs, name):
    from stormlens import jobs

    parts, _ = dirs
    table = STREAMS[name]
    os.makedirs(f"{parts}/{table}.parquet")
    deliver(f"{odd}/{table}.parquet", f"{parts}/{table}.parquet", range(3), 3)
    whole, cut = (getattr(jobs, name)(spark, d) for d in (odd, parts))
    if name == "stream_dedupe_geo_tweets":  # copies of a tweet are the same row
        whole, cut = whole.select("tweet_id"), cut.select("tweet_id")
    rows = as_multiset(whole.collect())
    assert rows and rows == as_multiset(cut.collect())


@pytest.mark.parametrize("parts", [1, 2, 4])
def test_closed_hours_do_not_depend_on_how_rows_are_delivered(spark, dirs, parts):
    import datetime as dt

    landing, state = dirs
    at = lambda h, m=0: dt.datetime(2024, 10, 20, h, m, tzinfo=dt.timezone.utc)
    # (tweet, posted, received), made up: tweet 3 comes just in time, 4 too late, 1 twice.
    rows = [(1, at(1), at(1, 1)), (1, at(1), at(1, 2)), (2, at(1, 59), at(2)), (3, at(1, 30), at(3, 59)),
            (4, at(1, 30), at(4)), (5, at(4, 30), at(4, 31)), (6, at(8), at(8)), (7, at(8, 5), at(8, 5))]
    schema = "tweet_id long, posted_at timestamp, received_at timestamp"
    for i in range(parts):
        part = rows[i * len(rows) // parts : (i + 1) * len(rows) // parts]
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(landing)
        got = S.stream_hourly_tweet_counts_watermarked(spark, landing, state)
    hour = lambda r: r["hour"].astimezone(dt.timezone.utc).hour
    assert sorted((hour(r), r["rows"], r["tweets"]) for r in got.collect()) == [(1, 4, 3), (4, 1, 1)]
