"""Hand-worked edge cases that pin the semantics of each analysis."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stormlens.functions import count_problem, day_of, hour_of, known, parse_count, whole_seconds_between
from stormlens.plans import advice as A
from stormlens.plans import audit as Q
from stormlens.plans import damage as D
from stormlens.plans import places as P
from stormlens.schema import DEAD, INFRA, INJURED_DEAD, BOTH
from tests.rows import advice_df, advice_rows, damage_df, tweets_df


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_known_drops_substring_nan_and_null(spark):
    df = spark.createDataFrame([("Nan",), ("Nanbrook",), ("nan",), (None,), ("Alder",)], "p string")
    kept = {r[0] for r in df.where(known("p")).collect()}
    exact = {r[0] for r in df.where(known("p", exact=True)).collect()}
    assert kept == {"nan", "Alder"}
    assert exact == {"Nanbrook", "nan", "Alder"}


@pytest.mark.parametrize(
    "text,expected",
    [("3", 3), ("3.0", 3), ("3.7", 3), (" 3 ", 3), ("\t4\n", 4), ("-1", -1), ("-1.5", -1), ("2147483647.5", 2147483647),
     ("Nan", None), ("NaN", None), ("inf", None), ("Infinity", None), ("", None), ("many", None),
     ("1,200", None), ("4000000000", None), ("3d", None), (None, None)],
)
def test_parse_count(spark, text, expected):
    df = spark.createDataFrame([(text,)], "p string")
    assert df.select(parse_count("p")).first()[0] == expected


@pytest.mark.parametrize(
    "text,reason",
    [("3", None), (None, None), ("", None), ("  ", None), ("Nan", None), ("nan", "not a number"),
     ("many", "not a number"), ("1,200", "not a number"), ("4000000000", "out of range"), ("-1", None)],
)
def test_count_problem(spark, text, reason):
    df = spark.createDataFrame([(text,)], "p string")
    assert df.select(count_problem("p")).first()[0] == reason


def test_time_helpers_are_utc(spark):
    ts = dt.datetime(2024, 10, 29, 23, 59, 59, 999999, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts, ts + dt.timedelta(seconds=3600, microseconds=1))], "a timestamp, b timestamp")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        r = df.select(day_of("a"), hour_of("a"), whole_seconds_between("a", "b")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert r[0] == dt.date(2024, 10, 29)
    assert r[1] == dt.datetime(2024, 10, 29, 23, 0)
    assert r[2] == 3600


def test_advice_counts_keep_null_and_variants(spark):
    got = dict((r[0], r[1]) for r in A.advice_counts(advice_df(spark)).collect())
    assert got[None] == 1 and sum(got.values()) == 12
    assert "A hurricane sighting has been reported " in got


def test_sighting_places_min_point_nulls_last(spark):
    got = rows(A.sighting_places(advice_df(spark)))
    assert got == sorted([("Alder", 40.0, -74.0), ("Cedar", None, None)], key=repr)


def test_exact_nan_keeps_nantucket(spark):
    got = {r[0] for r in A.sighting_places_exact_nan(advice_df(spark)).collect()}
    assert got == {"Alder", "Cedar", "Nantucket"}


def test_top_shelter_tie_goes_to_smallest_name_and_uses_all_rows(spark):
    got = rows(A.top_shelter_place(advice_df(spark)))
    assert got == sorted([(40.0, -74.0, "Alder"), (40.5, -74.5, "Alder")], key=repr)


def test_top_place_empty_input_gives_no_rows(spark):
    assert A.top_sighting_place(advice_df(spark).limit(0)).count() == 0


def test_warned_and_sighted_needs_equal_coordinates(spark):
    assert rows(A.warned_and_sighted(advice_df(spark))) == [("Alder", 40.0, -74.0)]


def test_warned_not_sighted(spark):
    extra = [("A hurricane warning has been issued or has been lifted", "Fir", 1.0, 1.0, None)] * 2
    got = rows(A.warned_not_sighted(advice_df(spark, advice_rows() + extra)))
    assert got == [("Fir", 2)]


def test_transport_is_case_sensitive(spark):
    got = rows(A.transport_places(advice_df(spark)))
    assert got == sorted([("Alder", 40.0, -74.0), ("Cedar", None, None)], key=repr)


def test_casualty_totals_overlap_and_null(spark):
    got = dict(rows(D.casualty_totals(damage_df(spark))))
    # dead: 3 + 2 + 4 + 20 (NULLs skipped); injured: 2 + 10; missing: out of range -> NULL
    assert got == {"dead": 29, "injured": 12, "missing": None}


def test_casualty_totals_empty_gives_three_null_rows(spark):
    got = rows(D.casualty_totals(damage_df(spark).limit(0)))
    assert got == sorted([("dead", None), ("injured", None), ("missing", None)], key=repr)


def test_casualties_by_place_repeats_place_total(spark):
    got = rows(D.casualties_by_place(damage_df(spark)))
    assert got == sorted([
        ("Alder", 40.0, -74.0, 5, 50, 50), ("Alder", 40.5, -74.5, 5, 50, 50),
        ("Birch", 41.0, -73.0, 4, 50, 50), ("Dune", 34.0, -118.0, None, 50, 50),
    ], key=repr)


def test_top_casualty_place_ignores_null_sums(spark):
    got = rows(D.top_casualty_place(damage_df(spark)))
    assert got == sorted([(40.0, -74.0, "Alder", 50, 50), (40.5, -74.5, "Alder", 50, 50)], key=repr)


def test_damaged_buildings_keeps_duplicates_and_drops_nan_assets(spark):
    got = rows(D.damaged_buildings(damage_df(spark)))
    assert got == [("Office Building", 34.0, -118.0), ("Office Building", 34.0, -118.0)]


def test_economic_losses(spark):
    assert rows(D.economic_losses(damage_df(spark))) == [("Insured Losses",)]


def test_asset_mentions_four_rows_with_zeros(spark):
    got = dict(rows(D.asset_mentions(damage_df(spark))))
    assert got == {"Subway": 1, "Station": 1, "Hospital": 0, "Building": 2}
    empty = dict(rows(D.asset_mentions(damage_df(spark).limit(0))))
    assert empty == {"Subway": 0, "Station": 0, "Hospital": 0, "Building": 0}


def test_asset_mention_shares_null_when_all_zero(spark):
    got = rows(D.asset_mention_shares(damage_df(spark).limit(0)))
    assert all(r[2] is None for r in got) and len(got) == 4


def test_top_category_by_state_keeps_ties_and_drops_pair_without_promotion(spark):
    got = rows(D.top_category_by_state(damage_df(spark)))
    assert ("California", 1, DEAD) not in got
    assert got == sorted([
        ("New York", 1, DEAD), ("New York", 1, INJURED_DEAD), ("New Jersey", 2, BOTH), ("NEW YORK", 1, "people dead"),
    ], key=repr)


def test_top_category_icons_replace_known_labels(spark):
    icons = spark.createDataFrame([(DEAD, "icon://dead"), (INFRA, "icon://infra")], "category string, icon_url string")
    got = rows(D.top_category_by_state_icons(damage_df(spark), icons))
    assert ("New York", 1, "icon://dead") in got and ("New York", 1, INJURED_DEAD) in got


def test_parse_and_quarantine(spark):
    df = damage_df(spark)
    q = rows(Q.quarantine_unparsed_counts(df))
    assert sorted((r[2], r[3]) for r in q) == [
        ("1,200", "not a number"), ("4000000000", "out of range"), ("many", "not a number"),
    ]
    parsed = dict((r[0], r[1]) for r in Q.parse_casualty_counts(df).collect())
    assert parsed["20.7"] == 20 and parsed[" 4 "] == 4 and parsed["Nan"] is None


def test_label_vocabulary_audit(spark):
    audit = Q.label_vocabulary_audit(advice_df(spark), damage_df(spark)).collect()
    got = {(r[0], r[1]): (r[2], r[3], r[4]) for r in audit}
    assert got[("damage", "people dead")] == (1, False, DEAD)
    assert got[("damage", DEAD)] == (3, True, DEAD)
    assert got[("advice", None)] == (1, False, None)


def test_missing_value_audit_partitions_rows(spark):
    audit = Q.missing_value_audit({"damage_reports": damage_df(spark)}, {"damage_reports": ("asset",)}).collect()
    got = {(r[0], r[1]): r for r in audit}
    r = got[("damage_reports", "asset")]
    assert (r["rows"], r["null_rows"], r["nan_rows"], r["nan_inside_rows"], r["known_rows"]) == (13, 1, 4, 1, 7)


def test_unit_label_conflicts(spark):
    got = rows(Q.unit_label_conflicts(damage_df(spark, [
        (1, DEAD, "1", None, "A", None, None, None),
        (1, "people dead", "1", None, "A", None, None, None),
        (1, None, "1", None, "A", None, None, None),
        (2, DEAD, "1", None, "A", None, None, None),
        (2, DEAD, "1", None, "A", None, None, None),
    ])))
    assert got == [(1, ["People dead", "people dead"], 3)]


def test_latest_unit_labels_collapses_repeats_and_keeps_ties(spark):
    base = damage_df(spark, [(1, DEAD, "1", None, "A", None, None, None)])
    row = base.first()
    later = row["judged_at"] + dt.timedelta(days=1)
    relabelled = tuple(row[:2]) + ("other",) + tuple(row[3:-1]) + (later,)
    data = [tuple(row), tuple(row), tuple(row[:-1]) + (later,), relabelled]
    got = Q.latest_unit_labels(spark.createDataFrame(data, base.schema)).collect()
    assert len(got) == 2 and {r["damage_type"] for r in got} == {DEAD, "other"}


def test_fill_missing_coordinates(spark):
    damage = damage_df(spark, [
        (1, DEAD, "1", None, "A", 1.0, 2.0, None),
        (2, DEAD, "1", None, "A", None, None, None),
        (3, DEAD, "1", None, "A", None, None, None),
    ])
    tweet_id = F.when(F.col("unit_id") == 2, F.lit(77)).when(F.col("unit_id") == 3, F.lit(None)).otherwise(F.lit(5))
    damage = damage.withColumn("tweet_id", tweet_id)
    copy = (77, 0, 0, "u", "t", 9.0, 8.0)
    tweets = tweets_df(spark, [copy, copy, (5, 0, 0, "u", "t", 3.0, 3.0)])
    got = rows(P.fill_missing_coordinates(damage, tweets))
    want = [(1, 5, 1.0, 2.0, "report"), (2, 77, 9.0, 8.0, "tweet"), (3, None, None, None, None)]
    assert got == sorted(want, key=repr)


def test_place_advice_profile_combines_tables(spark):
    got = {r[0]: tuple(r[1:]) for r in P.place_advice_profile(advice_df(spark), damage_df(spark)).collect()}
    assert got["Alder"] == (2, 2, 1, 2, 5)
    assert got["Birch"] == (0, 0, 1, 0, 4)
    assert got["Elm"] == (0, 0, 0, 0, None)


def test_place_directory_counts_each_unit_once_per_value(spark):
    said = [(1, "Port Ash", 0.0, 5.0, "X"), (1, " Port Ash", -0.0, 5.0, "X"), (2, "port ash", -3.0, 5.0, "Y"), (2, "port ash", -3.0, 5.0, "Y"),
            (3, "port ash", 3.0, None, "Nan"), (None, "PORT ASH", 9.0, 9.0, "A"), (None, "Lone", None, None, None), (4, " ", 1.0, 1.0, "X")]
    damage = damage_df(spark, [(unit, None, None, None, *where) for unit, *where in said])
    advice = advice_df(spark, [(None, None, 1.0, 1.0, None), (None, "port ash", None, 5.0, None)])
    got = P.place_directory(advice, damage).select("place", "spellings", "latitude", "longitude", "state", "reports")
    assert rows(got) == [
        ("Lone", ["Lone"], None, None, None, 0),
        ("port ash", [" Port Ash", "PORT ASH", "Port Ash", "port ash"], -3.0, 5.0, "X", 4),
    ]


def test_recode_with_a_dict(spark):
    from stormlens.operators import recode

    df = spark.createDataFrame([("x",), ("y",), (None,)], "c string")
    got = sorted((r[0] for r in recode(df, "c", {"x": "X"}).collect()), key=repr)
    assert got == sorted(["X", "y", None], key=repr)


def test_one_per_key_keeps_whole_row_nulls_last(spark):
    from stormlens.operators import one_per_key

    df = spark.createDataFrame(
        [("a", None, "x"), ("a", 2, "y"), ("a", 2, "b"), ("b", None, "z"), ("b", None, "c")],
        "k string, o int, v string",
    )
    got = sorted(map(tuple, one_per_key(df, "k", ["o"]).collect()))
    assert got == [("a", 2, "b"), ("b", None, "c")]
