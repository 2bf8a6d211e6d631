"""Distance joins against a comparison of all pairs. All points and people are made up for the tests."""

from __future__ import annotations

import math
import random

import pytest

from stormlens.operators import nearby
from stormlens.operators.nearby import count_people_near, nearest_target
from stormlens.plans.nearby import evacuation_flows
from tests.rows import tweets_df


def km(a: tuple, b: tuple) -> float:
    (lat, lon), (other_lat, other_lon) = (tuple(map(math.radians, p)) for p in (a, b))
    half = math.sin((other_lat - lat) / 2) ** 2 + math.cos(lat) * math.cos(other_lat) * math.sin((other_lon - lon) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(half, 1)))


def some_points(count: int, seed: int) -> list[tuple]:
    """(group, latitude, longitude): over the whole globe, crowded in one spot, at the poles and on the date line."""
    rng = random.Random(seed)
    spread = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(count)]
    crowded = [(40 + rng.randrange(9) / 50, -74 + rng.randrange(9) / 50) for _ in range(count)]
    edges = [(90.0, 0.0), (90.0, 77.0), (-90.0, 0.0), (89.99, 180.0), (0.0, 180.0), (0.0, -180.0), (0.01, -179.99), (0.01, 179.99)]
    return [(rng.choice("ab"), *p) for p in spread + crowded + edges * 3]


def test_nearest_matches_all_pairs(spark):
    points, shelters = some_points(60, 1) + [("none", 1.0, 1.0)], [(*p, f"s{i % 7}") for i, p in enumerate(some_points(25, 2))]
    got = nearest_target(
        spark.createDataFrame(points, "day string, latitude double, longitude double"),
        spark.createDataFrame(shelters, "day string, latitude double, longitude double, shelter string"), "day", "shelter",
    ).collect()
    assert {tuple(r)[:3] for r in got} == {p for p in points if p[0] != "none"} and len(got) == len(set(points)) - 1
    for day, lat, lon, target in got:
        least = min(km((lat, lon), s[1:3]) for s in shelters if s[0] == day)
        assert target.km == pytest.approx(least, abs=1e-6)
        assert km((lat, lon), (target.latitude, target.longitude)) == pytest.approx(least, abs=1e-6)


def test_equal_distances_go_to_the_smallest_name(spark):
    points = spark.createDataFrame([(1, 0.0, 0.0)], "day int, latitude double, longitude double")
    shelters = [(1, 0.0, 1.0, "b"), (1, 0.0, -1.0, "a"), (1, 0.0, -1.0, "c"), (1, 0.0, 1.0, "a")]
    found = nearest_target(points, spark.createDataFrame(shelters, "day int, latitude double, longitude double, name string"), "day", "name")
    assert tuple(found.first().target)[1:] == ("a", 0.0, -1.0)


@pytest.mark.parametrize("radius,crowd", [(10, 20_000), (10, 5), (3000, 20_000), (20_100, 20_000)])
def test_people_near_match_all_pairs(spark, monkeypatch, radius, crowd):
    monkeypatch.setattr(nearby, "CROWD", crowd)
    rng = random.Random(3)
    points, people = some_points(30, 4), [(*p, rng.choice(["Ann", "ann", "Bo", "Cy", "Di"])) for p in some_points(60, 5)]
    got = count_people_near(
        spark.createDataFrame(points, "day string, latitude double, longitude double"),
        spark.createDataFrame(people, "day string, latitude double, longitude double, who string"), "day", "who", radius,
    )
    near = {p: {w for day, lat, lon, w in people if day == p[0] and km(p[1:], (lat, lon)) <= radius} for p in points}
    assert {tuple(r)[:3]: r.n for r in got.collect()} == {p: len(w) for p, w in near.items() if w}


def test_moves_follow_each_users_own_tweets(spark):
    rows = [
        (1, 0, 0, "ann", "a", 40.5, -74.2),
        (2, 0, 0, "ann", "b", 40.5, -74.2),  # same instant: the smaller id comes first
        (3, 0.1, 0, "ann", "c", None, None),
        (4, 30, 0, "ann", "d", 41.5, -74.2),  # about 111 km, a day later
        (4, 30, 0, "ann", "d", 41.5, -74.2),
        (5, 30.1, 0, "ann", "e", 41.6, -74.2),  # too near
        (6, 30, 0, "bob", "f", 10.0, 10.0),
        (7, 31, 0, "bob", "g", 0.0, 179.9),
        (8, 32, 0, "bob", "h", 0.0, -179.9),  # 22 km across the date line
    ]
    got = evacuation_flows(tweets_df(spark, rows)).drop("day").collect()
    assert sorted(map(tuple, got)) == [(10, 10, 0, 179, 1, 1), (40, -75, 41, -75, 1, 1)]
