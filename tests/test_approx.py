"""Approximate analyses stay within their stated error of exact answers."""

from __future__ import annotations

import numpy as np

from stormlens.functions import known
from stormlens.plans import approx as X
from stormlens.plans import damage as D
from stormlens.plans.geo import geo_tweet_grid_counts
from stormlens.sources import read_table


def test_asset_mentions_within_five_percent(spark, sf001):
    damage = read_table(spark, sf001, "damage_reports")
    exact = dict(tuple(r) for r in D.asset_mentions(damage).collect())
    approx = dict(tuple(r) for r in X.approx_asset_mentions(damage).collect())
    assert approx.keys() == exact.keys()
    for k, v in exact.items():
        assert (approx[k] == 0) == (v == 0) and abs(approx[k] - v) <= 0.05 * v


def test_grid_users_within_five_percent(spark, sf001):
    tweets = read_table(spark, sf001, "geo_tweets")
    exact = {(r[0], r[1]): r[4] for r in geo_tweet_grid_counts(tweets).collect()}
    approx = {(r[0], r[1]): r[2] for r in X.approx_grid_distinct_users(tweets).collect()}
    assert approx.keys() == exact.keys()
    assert all(approx[c] >= 1 and abs(approx[c] - exact[c]) <= 0.05 * exact[c] for c in exact)


def test_casualty_quantile_ranks(spark, odd):
    damage = read_table(spark, odd, "damage_reports")
    values = D.people_count(damage)
    pdf = damage.select("damage_type", values.alias("p")).where("p IS NOT NULL").toPandas()
    got = {r[0]: r for r in X.approx_casualty_quantiles(damage).collect()}
    for label, grp in pdf.groupby("damage_type"):
        if label not in got:
            assert label not in {"People dead", "People injured"}
            continue
        v = np.sort(grp["p"].to_numpy())
        n = len(v)
        assert got[label]["n"] == n
        for q, est in ((0.5, got[label]["median"]), (0.9, got[label]["p90"])):
            assert (v < est).sum() <= (q + 0.01) * n and (v <= est).sum() >= (q - 0.01) * n


def test_heavy_hitters_bounds(spark, sf001):
    damage = read_table(spark, sf001, "damage_reports").repartition(7)
    n = damage.count()
    exact = {r[0]: r[1] / n for r in damage.where(known("place")).groupBy("place").count().collect()}
    got = {r[0]: r[1] for r in X.approx_place_heavy_hitters(damage).collect()}
    for place, share in exact.items():
        if share >= 0.01:
            assert place in got
        if share < 0.005:
            assert place not in got
    for place, est in got.items():
        assert abs(est - exact[place]) <= 0.001


def test_heavy_hitters_summary_is_bounded(spark, sf001):
    damage = read_table(spark, sf001, "damage_reports")
    got = {r[0] for r in X.approx_place_heavy_hitters(damage, support=0.01, error=0.005).collect()}
    exact = damage.where(known("place")).groupBy("place").count().toPandas()
    share = exact.set_index("place")["count"] / damage.count()
    assert set(share[share >= 0.01].index) <= got


def test_heavy_hitter_parameters_are_checked(spark, sf0001):
    import pytest

    damage = read_table(spark, sf0001, "damage_reports")
    with pytest.raises(ValueError):
        X.approx_place_heavy_hitters(damage, support=0.01, error=0.02)
