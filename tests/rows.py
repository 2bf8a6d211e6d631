"""Small hand-built report tables with odd rows, for edge-case tests.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from stormlens.schema import (
    ADVICE_SCHEMA,
    BOTH,
    DAMAGE_SCHEMA,
    DEAD,
    GEO_TWEETS_SCHEMA,
    INFRA,
    INJURED,
    INJURED_DEAD,
    MISSING,
    NOT_DAMAGE,
    SHELTER,
    SIGHTING,
    UNSPECIFIED,
    WARNING,
)

T0 = dt.datetime(2024, 10, 29, 12, 30, tzinfo=dt.timezone.utc)


def advice_rows():
    """(advice_type, place, latitude, longitude, tweet) rows."""
    return [
        (SIGHTING, "Alder", 40.0, -74.0, "airport shut"),
        (SIGHTING, "Alder", 40.5, -74.5, "high winds"),
        (WARNING, "Alder", 40.0, -74.0, None),
        (WARNING, "Alder", 40.0, -74.0, "subway shut"),
        (SHELTER, "Alder", 40.0, -74.0, "beds free"),
        (SHELTER, "Birch", 41.0, -73.0, "Airport open"),
        (WARNING, "Cedar", None, None, "no taxis"),
        (SIGHTING, "Cedar", None, None, "heavy rain"),
        (SIGHTING, "Nantucket", 41.25, -70.0, "airport shut"),
        (SHELTER, "Nan", None, None, "subway shut"),
        (None, None, None, None, "taxi queue"),
        (SIGHTING + " ", "Dune", 1.0, 1.0, "variant label"),
    ]


def advice_df(spark, rows=None):
    data = []
    for i, (label, place, lat, lon, tweet) in enumerate(rows or advice_rows()):
        data.append((i, 1000 + i, label, 0.9, tweet, place, lat, lon, T0, T0 + dt.timedelta(hours=i)))
    return spark.createDataFrame(data, ADVICE_SCHEMA)


def damage_rows():
    """(unit_id, damage_type, people, asset, place, latitude, longitude, state) rows."""
    return [
        (1, DEAD, "3", "Nan", "Alder", 40.0, -74.0, "New York"),
        (2, INJURED_DEAD, "2.0", "Nan", "Alder", 40.5, -74.5, "New York"),
        (3, BOTH, " 4 ", "Subway Station", "Birch", 41.0, -73.0, "New Jersey"),
        (3, BOTH, "Nan", "Subway Station", "Birch", 41.0, -73.0, "New Jersey"),
        (4, INJURED, "10", None, "Birch", 41.0, -73.0, "New Jersey"),
        (5, INFRA, None, "Office Building", "Dune", 34.0, -118.0, "California"),
        (6, INFRA, "", "Office Building", "Dune", 34.0, -118.0, "California"),
        (7, DEAD, "many", "Nan", "Dune", 34.0, -118.0, "California"),
        (8, NOT_DAMAGE, "1,200", "Insured Losses", "Nan", None, None, "New York"),
        (9, DEAD, "20.7", "Nan", "Nan", None, None, "Nan"),
        (10, UNSPECIFIED, "-1", "Hospital Building", "Alder", 40.0, -74.0, "New York"),
        (11, MISSING, "4000000000", "subway tunnel", "Elm", 1.0, 2.0, None),
        (12, "people dead", "5", "Building Nan", "Elm", 1.0, 2.0, "NEW YORK"),
    ]


def damage_df(spark, rows=None):
    data = []
    for i, (unit, label, people, asset, place, lat, lon, state) in enumerate(rows or damage_rows()):
        data.append((unit, 2000 + i, label, 0.8, people, asset, place, lat, lon, state, f"tweet {i}",
                     T0, T0 + dt.timedelta(days=i)))
    return spark.createDataFrame(data, DAMAGE_SCHEMA)


def tweets_df(spark, rows):
    """rows: (tweet_id, posted_offset_hours, received_offset_hours, user, text, lat, lon)."""
    data = [
        (tid, T0 + dt.timedelta(hours=p), T0 + dt.timedelta(hours=r), user, "en", text, lat, lon, None)
        for tid, p, r, user, text, lat, lon in rows
    ]
    return spark.createDataFrame(data, GEO_TWEETS_SCHEMA)
