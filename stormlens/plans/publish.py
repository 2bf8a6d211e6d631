"""Publishing the fifteen exact dashboard analyses as JSON records."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormlens.functions import mentions_any
from stormlens.plans import advice as A
from stormlens.plans import damage as D
from stormlens.schema import TRANSPORT_WORDS

# Dashboard analyses, by the table they read.
ADVICE_ANALYSES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "advice_counts": A.advice_counts,
    "sighting_places": A.sighting_places,
    "warning_places": A.warning_places,
    "shelter_places": A.shelter_places,
    "top_shelter_place": A.top_shelter_place,
    "top_sighting_place": A.top_sighting_place,
    "warned_and_sighted": A.warned_and_sighted,
    "transport_places": A.transport_places,
}
DAMAGE_ANALYSES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "casualty_totals": D.casualty_totals,
    "casualties_by_place": D.casualties_by_place,
    "top_casualty_place": D.top_casualty_place,
    "damaged_buildings": D.damaged_buildings,
    "economic_losses": D.economic_losses,
    "asset_mentions": D.asset_mentions,
    "top_category_by_state": D.top_category_by_state,
}


def dashboard_inputs(advice: DataFrame, damage: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The columns of both report tables that the analyses read; tweets only where they mention transport."""
    tweet = F.when(mentions_any("tweet", TRANSPORT_WORDS), F.col("tweet")).alias("tweet")
    return (
        advice.select("advice_type", "place", "latitude", "longitude", tweet),
        damage.select("unit_id", "damage_type", "people", "people_raw", "asset", "place", "latitude", "longitude", "state"),
    )


def dashboard_frames(advice: DataFrame, damage: DataFrame) -> dict[str, DataFrame]:
    """All fifteen analyses over the given (typed) report tables."""
    frames = {name: fn(advice) for name, fn in ADVICE_ANALYSES.items()}
    frames.update({name: fn(damage) for name, fn in DAMAGE_ANALYSES.items()})
    return frames
