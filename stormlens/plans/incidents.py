"""Reports merged into what they are about: units, incidents, and phrases on the rise."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stormlens.functions import day_of, in_labels, known, parse_count, phrases, tokens, trim_space
from stormlens.functions.time import MICROS_PER_HOUR
from stormlens.schema import DAMAGE_LABELS, FATAL, INJURED, INJURED_DEAD, MISSING, STOP_WORDS

POINT = ("latitude", "longitude")


def _latest(value: Column, usable: Column) -> Column:
    """The usable value judged last; ties go to the smallest."""
    age = F.coalesce(-F.unix_micros("judged_at"), F.lit(2**63 - 1))
    return F.min(F.when(usable, F.struct(age.alias("age"), value.alias("value"))))["value"]


def clean_damage_reports(damage: DataFrame, tweets: DataFrame) -> DataFrame:
    """One record per labelled unit, each column taken from the latest judgment that has a usable value for it.

    Labels are put into their usual spelling, texts are trimmed, counts are read
    as whole numbers, and values that say ``Nan`` are passed over. Latitude and
    longitude are taken together. A unit without a point gets its tweet's.
    """
    label = F.try_element_at(F.create_map(*(F.lit(t) for name in DAMAGE_LABELS for t in (name.lower(), name))), F.lower(trim_space("damage_type")))
    count = parse_count("people")
    texts = {c: trim_space(c) for c in ("asset", "place", "state")}
    has_point = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    units = damage.groupBy("unit_id").agg(
        _latest(label, label.isNotNull()).alias("damage_type"),
        _latest(count, count.isNotNull()).alias("people"),
        *(_latest(t, known(t) & (t != "")).alias(c) for c, t in texts.items()),
        *(_latest(F.col(c), F.col(c).isNotNull()).alias(c) for c in ("tweet_id", "tweet", "posted_at")),
        F.max("judged_at").alias("judged_at"),
        _latest(F.struct(*POINT), has_point).alias("point"),
    )
    collected = tweets.where(has_point & F.col("tweet_id").isNotNull()).groupBy("tweet_id").agg(F.min(F.struct(*POINT)).alias("seen"))
    # Only units that need their tweet's point take part in the join.
    needs = F.col("point").isNull() & F.col("tweet_id").isNotNull()
    filled = units.where(needs).join(collected, "tweet_id", "left").withColumn("point", F.col("seen")).drop("seen")
    return units.where(~needs).unionByName(filled).select(
        "unit_id", "tweet_id", "damage_type", "people", "asset", "place", "point.latitude", "point.longitude",
        "state", "tweet", "posted_at", "judged_at",
    )


def casualty_incidents(damage: DataFrame, gap_hours: float = 6) -> DataFrame:
    """Fatal reports of one place that follow each other within ``gap_hours``, as one incident.

    Reports in the same slot of that length always belong together, so every
    place is first reduced to a row per slot; only these are put in order.
    """
    gap = int(gap_hours * MICROS_PER_HOUR)
    posted = F.unix_micros("posted_at")
    kept = damage.where(in_labels("damage_type", FATAL) & known("place") & F.col("posted_at").isNotNull()).select(
        "place", "unit_id", "posted_at", parse_count("people").alias("people"), F.floor(posted / F.lit(gap)).alias("slot")
    )
    in_order = Window.partitionBy("place").orderBy("slot")
    slots = kept.groupBy("place", "slot").agg(F.min(posted).alias("first"), F.max(posted).alias("last"))
    begins = F.coalesce(F.col("first") - F.lag("last").over(in_order) > gap, F.lit(True))
    numbered = slots.withColumn("begins", begins.cast("int")).select("place", "slot", F.sum("begins").over(in_order).alias("incident"))
    return kept.join(numbered, ["place", "slot"]).groupBy("place", "incident").agg(
        F.min("posted_at").alias("started"), F.max("posted_at").alias("ended"),
        F.count_distinct("unit_id").alias("reports"), F.max("people").alias("people"),
    ).drop("incident")


def daily_rising_phrases(tweets: DataFrame, top: int = 10, stop_words: Iterable[str] = STOP_WORDS) -> DataFrame:
    """Per day, the ``top`` one- and two-word phrases whose share of tweets rose most over the calendar day before.

    A phrase counts once per tweet, and a re-delivered tweet once. Ties at the
    end of the list are all kept.
    """
    once = tweets.where("text IS NOT NULL").select("tweet_id", day_of("posted_at").alias("day"), "text").dropDuplicates(["tweet_id"])
    # Phrases name their words many times, so these are a column: written out in place, every pair would split the text anew.
    words = once.select("day", tokens("text", stop_words).alias("words"))
    counts = words.select("day", F.explode(F.array_distinct(phrases("words"))).alias("phrase")).groupBy("day", "phrase").agg(F.count("*").alias("tweets"))
    # Counting the texts, not the rows, lets the totals read the shuffle that the words come from.
    totals = once.groupBy("day").agg(F.count("text").alias("total"))
    shares = counts.join(F.broadcast(totals), "day").withColumn("share", F.col("tweets") / F.col("total"))
    day_before = Window.partitionBy("phrase").orderBy(F.unix_date("day")).rangeBetween(-1, -1)
    rise = F.col("share") - F.coalesce(F.sum("share").over(day_before), F.lit(0.0))
    rises = shares.select("day", "phrase", "tweets", F.round(rise, 9).alias("rise")).where("rise > 0")
    rank = F.rank().over(Window.partitionBy("day").orderBy(F.desc("rise")))
    return rises.withColumn("rank", rank).where(F.col("rank") <= top)


def toll_as_known(damage: DataFrame) -> DataFrame:
    """Dead, injured and missing as known at the end of each day of judging, every unit by its latest judgment so far.

    Judgments of the same instant go to the largest count, then the smallest
    label. A total is NULL while no unit that counts towards it has a readable
    count. Each day only adds how its judgments change the totals, so no unit is
    counted again for every later day.
    """
    count, label = parse_count("people").cast("long"), F.col("damage_type")
    tolls = {"dead": FATAL, "injured": (INJURED, INJURED_DEAD), "missing": (MISSING,)}
    latest = F.min(F.struct(-F.unix_micros("judged_at"), count.isNull(), -count, label.isNull(), label.alias("label"), count.alias("people")))
    standing = damage.where("unit_id IS NOT NULL AND judged_at IS NOT NULL").groupBy("unit_id", day_of("judged_at").alias("day")).agg(latest.alias("row"))
    counted = standing.select("unit_id", "day", *(F.when(in_labels("row.label", v), F.col("row.people")).alias(k) for k, v in tolls.items()))
    before = Window.partitionBy("unit_id").orderBy("day")
    change = lambda value: value - F.coalesce(F.lag(value).over(before), F.lit(0))
    changes = counted.select(
        "day", change(F.lit(1)).alias("units"),
        *(change(F.coalesce(k, F.lit(0))).alias(k) for k in tolls),
        *(change(F.col(k).isNotNull().cast("int")).alias(f"{k}_counts") for k in tolls),
    )
    daily = changes.groupBy("day").agg(*(F.sum(c).alias(c) for c in changes.columns[1:]))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row per day
    totals = daily.select("day", *(F.sum(c).over(so_far).alias(c) for c in daily.columns[1:]))
    return totals.select("day", "units", *(F.when(F.col(f"{k}_counts") > 0, F.col(k)).alias(k) for k in tolls))
