"""Merging reports into units and incidents, and labelling collected tweets. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from stormlens.functions import tokens
from stormlens.operators import one_per_key
from stormlens.plans.classify import is_holdout, label_collected_tweets
from stormlens.plans.incidents import casualty_incidents, clean_damage_reports, daily_rising_phrases, toll_as_known
from stormlens.schema import DAMAGE_LABELS, DAMAGE_SCHEMA, DEAD, INFRA
from stormlens.sources import read_table
from stormlens.workspace import new_version
from tests.rows import T0, tweets_df


def report(unit, judged=0, posted=T0, **values):
    row = dict.fromkeys(f.name for f in DAMAGE_SCHEMA.fields) | {"unit_id": unit, "tweet": "t", "posted_at": posted}
    return tuple((row | {"judged_at": T0 + dt.timedelta(hours=judged)} | values).values())


def test_reports_exactly_the_gap_apart_belong_together(spark):
    at = lambda hours, more=0: T0 + dt.timedelta(hours=hours, microseconds=more)
    times = [at(0), at(6), at(12), at(18, 1), at(30, 2)]
    rows = [report(i % 3, posted=t, damage_type=DEAD, place="Alder", people=str(i)) for i, t in enumerate(times)]
    rows += [report(9, posted=at(3), damage_type=DEAD, place="Birch", people="many"), rows[0]]
    got = casualty_incidents(spark.createDataFrame(rows, DAMAGE_SCHEMA)).select("place", F.unix_micros("started"), F.unix_micros("ended"), "reports", "people")
    micros = lambda t: int((t - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))
    want = {("Alder", times[0], times[2], 3, 2), ("Alder", times[3], times[3], 1, 3), ("Alder", times[4], times[4], 1, 4), ("Birch", at(3), at(3), 1, None)}
    assert sorted(map(tuple, got.collect())) == sorted((p, micros(a), micros(b), n, c) for p, a, b, n, c in want)


def test_incidents_match_walking_through_each_place(spark):
    rng = random.Random(8)
    rows = [report(rng.randrange(40), posted=T0 + dt.timedelta(minutes=rng.randrange(20_000)), damage_type=DEAD, place=rng.choice("xxxy")) for _ in range(150)]
    got = sorted((r.place, r.reports) for r in casualty_incidents(spark.createDataFrame(rows, DAMAGE_SCHEMA)).collect())
    want = []
    for place in "xy":
        last, units = None, set()
        for row in sorted((r for r in rows if r[6] == place), key=lambda r: r[11]):
            if last is not None and row[11] - last > dt.timedelta(hours=6):
                want.append((place, len(units)))
                units = set()
            units.add(row[0])
            last = row[11]
        want.append((place, len(units)))
    assert got == sorted(want)


def test_each_column_takes_its_own_latest_usable_value(spark):
    rows = [
        report(1, 0, damage_type=" people DEAD", people="3.9", asset=" Pier ", place="Nanbrook", latitude=1.0, longitude=2.0, tweet_id=5),
        report(1, 1, damage_type="nonsense", people="many", asset="Nan", place="b", latitude=3.0, state=" "),
        report(1, 1, damage_type=None, people=None, place="a", tweet="s"),
        report(2, 0, tweet_id=7), report(3, 0, tweet_id=8), report(4, 0, tweet_id=None),
    ]
    tweets = tweets_df(spark, [(7, 0, 0, "u", "t", 10.0, 20.0), (7, 0, 0, "u", "t", 10.0, 20.0), (8, 0, 0, "u", "t", None, None)])
    got = {r.unit_id: r for r in clean_damage_reports(spark.createDataFrame(rows, DAMAGE_SCHEMA), tweets).collect()}
    one = got[1]
    assert (one.damage_type, one.people, one.asset, one.place, one.latitude, one.longitude, one.state, one.tweet, one.tweet_id) == (
        DEAD, 3, "Pier", "a", 1.0, 2.0, None, "s", 5)
    assert [(got[u].latitude, got[u].longitude) for u in (2, 3, 4)] == [(10.0, 20.0), (None, None), (None, None)]


def test_phrases_are_compared_with_the_calendar_day_before(spark):
    rows = [(1, 0, 0, "u", "flood", 0.0, 0.0), (2, 0, 0, "u", "Flood flood", 0.0, 0.0), (3, 24, 24, "u", "flood", 0.0, 0.0),
            (4, 24, 24, "u", "calm", 0.0, 0.0), (5, 72, 72, "u", "flood", 0.0, 0.0), (5, 72, 72, "u", "flood", 0.0, 0.0)]
    got = daily_rising_phrases(tweets_df(spark, rows)).select(F.day("day").alias("d"), "phrase", "tweets", "rise", "rank").collect()
    first = T0.day
    assert sorted(map(tuple, got)) == sorted([
        (first, "flood", 2, 1.0, 1), (first, "flood flood", 1, 0.5, 2), (first + 1, "calm", 1, 0.5, 1), ((T0 + dt.timedelta(days=3)).day, "flood", 1, 1.0, 1),
    ])


def test_each_text_is_split_into_words_once(spark):
    text = daily_rising_phrases(tweets_df(spark, [(1, 0, 0, "u", "high water", 0.0, 0.0)]))._jdf.queryExecution().optimizedPlan().toString()
    assert {line.count("regexp_extract_all") for line in text.splitlines()} == {0, 1}


def test_phrases_are_counted_in_one_pass(spark):
    rises = daily_rising_phrases(tweets_df(spark, [(1, 0, 0, "u", "high water", 0.0, 0.0)]))
    assert len(rises.collect()) == 3
    ran = rises._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert ran.count("Generate explode") == 1 and ran.count("ReusedExchange") == 1


def test_tweets_without_phrases_count_for_the_day(spark):
    rows = [(1, 0, 0, "u", "flood", 0.0, 0.0), (2, 0, 0, "u", "", 0.0, 0.0), (3, 0, 0, "u", "the 911!", 0.0, 0.0),
            (4, 0, 0, "u", "calm", 0.0, 0.0), (5, 0, 0, "u", None, 0.0, 0.0)]
    undated = tweets_df(spark, [(6, 0, 0, "u", "flood", 0.0, 0.0)]).withColumn("posted_at", F.lit(None).cast("timestamp"))
    got = daily_rising_phrases(tweets_df(spark, rows).unionByName(undated)).select("phrase", "tweets", "rise", "rank").collect()
    assert sorted(map(tuple, got)) == [("calm", 1, 0.25, 1), ("flood", 1, 0.25, 1)]


def test_a_word_is_not_cut_at_a_dotted_capital(spark):
    words = spark.range(1).select(tokens(F.lit("Near İstanbul"))).first()[0]
    assert words == ["near", "İstanbul".lower()]


def test_collected_tweets_get_learnt_labels_and_their_accuracy(spark):
    rng = random.Random(2)
    said = {DEAD: ["two people died", "a man was found dead"], INFRA: ["the bridge is broken", "power lines and roads destroyed"]}
    rows = [report(i, damage_type=label, tweet=rng.choice(said[label])) for i in range(200) for label in [rng.choice([DEAD, INFRA])]]
    tweets = tweets_df(spark, [(1, 0, 0, "u", "people found dead", None, None), (2, 0, 0, "u", "broken roads", 1.0, 1.0),
                               (2, 0, 0, "u", "broken roads", 1.0, 1.0), (3, 0, 0, "u", None, None, None)])
    got = {r.tweet_id: r for r in label_collected_tweets(spark.createDataFrame(rows, DAMAGE_SCHEMA), tweets, f"{new_version(spark, 'test')}/model").collect()}
    assert set(got) == {1, 2, 3} and got[1].damage_type == DEAD and got[2].damage_type == INFRA
    assert got[1].confidence > 0.8 and got[2].confidence > 0.8 and 0 <= got[3].confidence <= 1


def test_confidence_is_the_share_of_right_labels(spark, sf001):
    """Held-out reports, passed in as if collected, get the crowd's label as often as the confidence says."""
    damage = read_table(spark, sf001, "damage_reports")
    held_out = damage.where(is_holdout() & F.col("damage_type").isin(list(DAMAGE_LABELS))).dropDuplicates(["unit_id"])
    collected = held_out.select(F.col("unit_id").alias("tweet_id"), F.col("tweet").alias("text"))
    found = label_collected_tweets(damage, collected, f"{new_version(spark, 'test')}/model").withColumnRenamed("damage_type", "found")
    both = found.join(held_out, F.col("unit_id") == found["tweet_id"]).agg(
        F.avg((F.col("found") == F.col("damage_type")).cast("int")).alias("right"), F.avg("confidence").alias("said")
    ).first()
    assert both.right > 0.7 and abs(both.right - both.said) < 0.05


def test_toll_follows_revised_judgments(spark):
    rows = [
        report(1, judged=0, damage_type=DEAD, people="5"),
        report(1, judged=0, damage_type=DEAD, people="3"),  # same instant: the larger count stands
        report(2, judged=1, damage_type=DEAD, people="many"),
        report(1, judged=30, damage_type=INFRA, people="5"),  # revised: nobody died
        report(2, judged=60, damage_type="People injured and dead", people=" 2.9 "),
    ]
    got = toll_as_known(spark.createDataFrame([*rows, rows[0]], DAMAGE_SCHEMA)).orderBy("day").collect()
    assert [tuple(r)[1:] for r in got] == [(2, 5, None, None), (2, None, None, None), (2, 2, 2, None)]
