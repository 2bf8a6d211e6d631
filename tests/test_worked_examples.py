"""Analyses of the small hand-built tables, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from stormlens.plans import advice as A
from stormlens.plans import audit as Q
from stormlens.plans import damage as D
from stormlens.plans import places as P
from stormlens.plans import timeline as L
from stormlens.schema import (
    BOTH, DEAD, INFRA, INJURED, INJURED_DEAD, MISSING, NOT_DAMAGE, SHELTER, SIGHTING, UNSPECIFIED, WARNING,
)
from tests.rows import advice_df, damage_df

DAY, NOON, POSTED = dt.date(2024, 10, 29), dt.datetime(2024, 10, 29, 12), dt.datetime(2024, 10, 29, 12, 30)
VARIANT = SIGHTING + " "
ADVICE_LABELS = {SIGHTING: 4, WARNING: 3, SHELTER: 3, None: 1, VARIANT: 1}
DAMAGE_LABELS = {
    DEAD: 3, INJURED_DEAD: 1, BOTH: 2, INJURED: 1, INFRA: 2, NOT_DAMAGE: 1, UNSPECIFIED: 1, MISSING: 1, "people dead": 1,
}

EXAMPLES = {
    "advice_shares": (lambda a, d: A.advice_shares(a), [(c, n, n / 12) for c, n in ADVICE_LABELS.items()]),
    "casualties_by_state": (lambda a, d: D.casualties_by_state(d), [
        ("New York", 5, 2, None), ("New Jersey", 4, 10, None), ("California", None, None, None), ("NEW YORK", None, None, None),
    ]),
    "top_casualty_places": (lambda a, d: D.top_casualty_places(d), [("Alder", 5, 1), ("Birch", 4, 2)]),
    "keyword_mentions_by_state": (lambda a, d: D.keyword_mentions_by_state(d), [
        (state, word, count)
        for state, counts in {"New Jersey": (1, 1, 0, 0), "California": (0, 0, 0, 2), "New York": (0, 0, 0, 0)}.items()
        for word, count in zip(("Subway", "Station", "Hospital", "Building"), counts)
    ]),
    "asset_mention_shares": (lambda a, d: D.asset_mention_shares(d), [
        ("Subway", 1, 0.25), ("Station", 1, 0.25), ("Hospital", 0, 0.0), ("Building", 2, 0.5),
    ]),
    "hourly_advice_counts": (lambda a, d: L.hourly_advice_counts(a), [(c, NOON, n) for c, n in ADVICE_LABELS.items()]),
    "hourly_damage_counts": (lambda a, d: L.hourly_damage_counts(d), [(c, NOON, n) for c, n in DAMAGE_LABELS.items()]),
    "daily_casualty_totals": (lambda a, d: L.daily_casualty_totals(d), [(DAY, 29, 12, None)]),
    "label_latency_by_day": (lambda a, d: L.label_latency_by_day(a, d), [("advice", DAY, 12, 0, 11.0), ("damage", DAY, 13, 5, 288.0)]),
    "place_coordinate_spread": (lambda a, d: P.place_coordinate_spread(a, d), [
        ("Alder", 8, 2, 0, 0.5, 0.5), ("Birch", 4, 1, 0, 0.0, 0.0), ("Cedar", 2, 0, 2, None, None),
        ("Dune", 4, 2, 0, 33.0, 119.0), ("Elm", 2, 1, 0, 0.0, 0.0),
    ]),
    "top_places_per_advice_category": (lambda a, d: A.top_places_per_advice_category(a), [
        (SIGHTING, "Alder", 2, 1), (SIGHTING, "Cedar", 1, 2), (WARNING, "Alder", 2, 1), (WARNING, "Cedar", 1, 2),
        (SHELTER, "Alder", 1, 1), (SHELTER, "Birch", 1, 1), (VARIANT, "Dune", 1, 1),
    ]),
    "damage_type_by_state_counts": (lambda a, d: D.damage_type_by_state_counts(d), [
        ("New York", DEAD, 1), ("New York", INJURED_DEAD, 1), ("New York", NOT_DAMAGE, 1), ("New York", UNSPECIFIED, 1),
        ("New Jersey", BOTH, 2), ("New Jersey", INJURED, 1), ("California", INFRA, 2), ("California", DEAD, 1),
        ("Nan", DEAD, 1), (None, MISSING, 1), ("NEW YORK", "people dead", 1),
    ]),
    "place_geojson": (lambda a, d: A.place_geojson(a), [("Alder", ("Point", [-74.0, 40.0])), ("Cedar", None)]),
    "label_confidence_by_type": (lambda a, d: Q.label_confidence_by_type(a, d), [
        *(("advice", c, n, n, 0.9, 0.9, 0) for c, n in ADVICE_LABELS.items()),
        *(("damage", c, n, n, 0.8, 0.8, 0) for c, n in DAMAGE_LABELS.items()),
    ]),
    "warning_lead_time": (lambda a, d: L.warning_lead_time(a), [("Alder", POSTED, POSTED, 0.0), ("Cedar", POSTED, POSTED, 0.0)]),
    "advice_counts_by_state": (lambda a, d: P.advice_counts_by_state(a, d), [
        ("New York", SIGHTING, 2), ("New York", WARNING, 2), ("New York", SHELTER, 1), ("New Jersey", SHELTER, 1), ("California", VARIANT, 1),
    ]),
}


@pytest.mark.parametrize("name", EXAMPLES)
def test_worked_example(spark, name):
    analysis, want = EXAMPLES[name]
    plain = lambda v: tuple(v) if hasattr(v, "asDict") else round(v, 9) if isinstance(v, float) else v
    got = [tuple(plain(v) for v in r) for r in analysis(advice_df(spark), damage_df(spark)).collect()]
    assert sorted(got, key=str) == sorted((tuple(plain(v) for v in r) for r in want), key=str)


def test_label_filters_reach_the_scan_and_no_python_runs(spark, sf0001):
    from stormlens.plans.approx import approx_place_heavy_hitters
    from stormlens.sources import read_table

    damage = read_table(spark, sf0001, "damage_reports")
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    assert "In(damage_type" in plan(D.casualties_by_place(damage))
    assert "Python" not in plan(approx_place_heavy_hitters(damage))
    assert plan(P.fill_missing_coordinates(damage, read_table(spark, sf0001, "geo_tweets"))).count("FileScan") == 3
    assert plan(D.asset_mention_shares(damage)).count("FileScan") == 1
