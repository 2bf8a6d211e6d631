"""Properties that must hold whatever the data: partitioning, duplication, subsets."""

from __future__ import annotations

from pyspark.sql import functions as F

from stormlens.plans import advice as A
from stormlens.plans import damage as D
from stormlens.sources import read_table
from tests.compare import as_multiset


def test_results_do_not_depend_on_partitioning(spark, odd):
    advice = read_table(spark, odd, "advice_reports")
    damage = read_table(spark, odd, "damage_reports")
    for fn, df in ((A.sighting_places, advice), (A.top_sighting_place, advice), (A.transport_places, advice),
                   (D.casualties_by_place, damage), (D.top_category_by_state, damage), (D.asset_mentions, damage)):
        once = as_multiset(fn(df).collect())
        again = as_multiset(fn(df.repartition(13, "unit_id")).collect())
        assert once == again, fn.__name__


def test_doubling_rows(spark, odd):
    advice = read_table(spark, odd, "advice_reports")
    damage = read_table(spark, odd, "damage_reports")
    twice_a, twice_d = advice.unionByName(advice), damage.unionByName(damage)
    counts = dict(map(tuple, A.advice_counts(advice).collect()))
    assert dict(map(tuple, A.advice_counts(twice_a).collect())) == {k: 2 * v for k, v in counts.items()}
    totals = dict(map(tuple, D.casualty_totals(damage).collect()))
    assert dict(map(tuple, D.casualty_totals(twice_d).collect())) == {
        k: None if v is None else 2 * v for k, v in totals.items()}
    assert as_multiset(D.asset_mentions(twice_d).collect()) == as_multiset(D.asset_mentions(damage).collect())
    assert as_multiset(A.sighting_places(twice_a).collect()) == as_multiset(A.sighting_places(advice).collect())


def test_warned_and_sighted_places_are_on_both_maps(spark, sf001):
    advice = read_table(spark, sf001, "advice_reports")
    both = {r[0] for r in A.warned_and_sighted(advice).collect()}
    assert both and both <= {r[0] for r in A.sighting_places(advice).collect()}
    assert both <= {r[0] for r in A.warning_places(advice).collect()}


def test_exact_nan_places_extend_sighting_places(spark, odd):
    advice = read_table(spark, odd, "advice_reports")
    loose = {r[0]: (r[1], r[2]) for r in A.sighting_places(advice).collect()}
    exact = {r[0]: (r[1], r[2]) for r in A.sighting_places_exact_nan(advice).collect()}
    assert all(exact[p] == v for p, v in loose.items())


def test_top_casualty_place_has_largest_value(spark, sf001):
    damage = read_table(spark, sf001, "damage_reports")
    by_place = D.casualties_by_place(damage).where(F.col("value").isNotNull())
    best = by_place.agg(F.max("value")).first()[0]
    winner = D.top_casualty_place(damage).first()["place"]
    assert by_place.where(F.col("place") == winner).first()["value"] == best
