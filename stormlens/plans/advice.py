"""Analyses of advice reports: categories, map points and co-occurrence.

``advice`` is a DataFrame with the columns of ``ADVICE_SCHEMA``. Labels
match exactly; a place is *known* when it is not NULL and free of ``Nan``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormlens.functions import geo_point, known, mentions_any
from stormlens.operators import (
    co_occurring,
    first_point_per_key,
    locate,
    rank_within,
    top_key,
    with_share,
)
from stormlens.schema import SHELTER, SIGHTING, TRANSPORT_WORDS, WARNING

POINT = ("place", "latitude", "longitude")


def advice_counts(advice: DataFrame) -> DataFrame:
    """Rows per raw ``advice_type``; NULL and ``Nan`` are groups of their own."""
    return advice.groupBy(F.col("advice_type").alias("category")).count()


def advice_shares(advice: DataFrame) -> DataFrame:
    """Rows per raw ``advice_type`` and their share of all advice rows."""
    return with_share(advice_counts(advice), "count")


def places_with_label(advice: DataFrame, label: str, exact_nan: bool = False) -> DataFrame:
    """One map point per known place holding ``label``.

    The point is the place's row with the smallest (latitude, longitude),
    NULLs last; repeated rows change nothing.
    """
    rows = advice.where((F.col("advice_type") == label) & known("place", exact=exact_nan))
    return first_point_per_key(rows.select(*POINT), "place")


def sighting_places(advice: DataFrame) -> DataFrame:
    """Known places where a storm sighting was reported."""
    return places_with_label(advice, SIGHTING)


def warning_places(advice: DataFrame) -> DataFrame:
    """Known places where a storm warning was issued or lifted."""
    return places_with_label(advice, WARNING)


def shelter_places(advice: DataFrame) -> DataFrame:
    """Known places where a shelter was reported open."""
    return places_with_label(advice, SHELTER)


def sighting_places_exact_nan(advice: DataFrame) -> DataFrame:
    """Sighting places where only a whole ``Nan`` value counts as missing."""
    return places_with_label(advice, SIGHTING, exact_nan=True)


def top_place_coordinates(advice: DataFrame, label: str) -> DataFrame:
    """Every distinct (latitude, longitude, place) of the known place with most ``label`` rows.

    Ties go to the smallest place name. The coordinates come from all rows
    of the winning place, whatever their label. No rows when nothing
    qualifies.
    """
    counts = (
        advice.where((F.col("advice_type") == label) & known("place")).groupBy("place").count()
    )
    winner = top_key(counts, "place", "count")
    return locate(advice, winner, "place").select("latitude", "longitude", "place").distinct()


def top_shelter_place(advice: DataFrame) -> DataFrame:
    """All recorded coordinates of the known place with most shelter reports."""
    return top_place_coordinates(advice, SHELTER)


def top_sighting_place(advice: DataFrame) -> DataFrame:
    """All recorded coordinates of the known place with most sightings."""
    return top_place_coordinates(advice, SIGHTING)


def warned_and_sighted(advice: DataFrame) -> DataFrame:
    """Known (place, latitude, longitude) with both a warning and a sighting.

    Both reports must share place and both coordinates; a NULL coordinate
    never matches.
    """
    rows = advice.where(known("place"))
    return co_occurring(
        rows, POINT, F.col("advice_type") == WARNING, F.col("advice_type") == SIGHTING
    )


def warned_not_sighted(advice: DataFrame) -> DataFrame:
    """Known places with a warning and no sighting, with their warning count."""
    label = F.col("advice_type")
    return (
        advice.where(known("place") & label.isin(WARNING, SIGHTING))
        .groupBy("place")
        .agg(
            F.count(F.when(label == WARNING, 1)).alias("warnings"),
            F.count(F.when(label == SIGHTING, 1)).alias("_sightings"),
        )
        .where((F.col("warnings") > 0) & (F.col("_sightings") == 0))
        .select("place", "warnings")
    )


def transport_places(advice: DataFrame, words: Sequence[str] = TRANSPORT_WORDS) -> DataFrame:
    """Distinct known (place, latitude, longitude) whose tweet mentions a transport word."""
    return (
        advice.where(known("place") & mentions_any("tweet", words)).select(*POINT).distinct()
    )


def top_places_per_advice_category(advice: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most reported known places per raw advice label, ties kept."""
    counts = (
        advice.where(known("place") & F.col("advice_type").isNotNull())
        .groupBy(F.col("advice_type").alias("category"), "place")
        .count()
    )
    ranked = rank_within(counts, ["category"], "count")
    return ranked.where(F.col("rank") <= n).select("category", "place", "count", F.col("rank").cast("int"))


def place_geojson(advice: DataFrame) -> DataFrame:
    """Sighting places as GeoJSON point geometries, longitude first."""
    return sighting_places(advice).select(
        "place", geo_point("longitude", "latitude").alias("geometry")
    )


__all__ = [
    "advice_counts", "advice_shares", "places_with_label", "sighting_places", "warning_places",
    "shelter_places", "sighting_places_exact_nan", "top_place_coordinates", "top_shelter_place",
    "top_sighting_place", "warned_and_sighted", "warned_not_sighted", "transport_places",
    "top_places_per_advice_category", "place_geojson",
]
