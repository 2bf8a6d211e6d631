"""Runnable jobs: each reads the tables it needs from a data folder.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds one
Parquet table per name (``damage_reports.parquet`` and so on), and returns
a lazy DataFrame. Jobs that must persist something (models, published
records, stream state) write under the shared folder from
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from stormlens.plans import advice as A
from stormlens.plans import approx as X
from stormlens.plans import audit as Q
from stormlens.plans import classify as C
from stormlens.plans import damage as D
from stormlens.plans import geo as G
from stormlens.plans import incidents as I
from stormlens.plans import nearby as N
from stormlens.plans import places as P
from stormlens.plans import publish as U
from stormlens.plans import sub_events as E
from stormlens.plans import timeline as L
from stormlens.sinks import latest_version, publish_records, read_published, write_records, write_table
from stormlens.sources import read_reports, read_sub_events, read_table, table_path, typed_damage
from stormlens.sources.tables import delivery
from stormlens.streaming import views as S
from stormlens.workspace import job_dir, new_version, version_name


def _advice(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "advice_reports")


def _damage(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "damage_reports")


def _tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "geo_tweets")


def _delivered(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Reports as delivered, in CSV or Parquet, conformed by column name."""
    path, fmt = delivery(spark, data_dir, f"{kind}_reports")
    return read_reports(spark, path, kind, fmt=fmt)


# Advice reports.

def advice_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advice reports per raw label."""
    return A.advice_counts(_advice(spark, data_dir))


def advice_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advice reports per raw label with their share."""
    return A.advice_shares(_advice(spark, data_dir))


def sighting_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """One map point per known sighting place."""
    return A.sighting_places(_advice(spark, data_dir))


def warning_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """One map point per known warning place."""
    return A.warning_places(_advice(spark, data_dir))


def shelter_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """One map point per known shelter place."""
    return A.shelter_places(_advice(spark, data_dir))


def sighting_places_exact_nan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sighting places where only a whole 'Nan' is missing."""
    return A.sighting_places_exact_nan(_advice(spark, data_dir))


def top_shelter_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates of the place with most shelter reports."""
    return A.top_shelter_place(_advice(spark, data_dir))


def top_sighting_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates of the place with most sightings."""
    return A.top_sighting_place(_advice(spark, data_dir))


def warned_and_sighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places and coordinates with both a warning and a sighting."""
    return A.warned_and_sighted(_advice(spark, data_dir))


def warned_not_sighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places warned but never sighted."""
    return A.warned_not_sighted(_advice(spark, data_dir))


def transport_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places whose advice tweets mention transport."""
    return A.transport_places(_advice(spark, data_dir))


def top_places_per_advice_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most reported places per advice label."""
    return A.top_places_per_advice_category(_advice(spark, data_dir))


def place_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sighting places as GeoJSON points."""
    return A.place_geojson(_advice(spark, data_dir))


# Damage reports.

def casualty_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total dead, injured and missing."""
    return D.casualty_totals(_damage(spark, data_dir))


def casualties_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead, injured and missing per known state."""
    return D.casualties_by_state(_damage(spark, data_dir))


def casualties_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fatal casualty total per place, on each of its coordinates."""
    return D.casualties_by_place(_damage(spark, data_dir))


def top_casualty_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates of the place with the largest fatal sum."""
    return D.top_casualty_place(_damage(spark, data_dir))


def top_casualty_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten places with the largest fatal sums."""
    return D.top_casualty_places(_damage(spark, data_dir))


def damaged_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates of reports naming damaged buildings."""
    return D.damaged_buildings(_damage(spark, data_dir))


def economic_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Asset texts mentioning losses or worth of damage."""
    return D.economic_losses(_damage(spark, data_dir))


def asset_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct units per asset keyword."""
    return D.asset_mentions(_damage(spark, data_dir))


def asset_mention_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct units per asset keyword with shares."""
    return D.asset_mention_shares(_damage(spark, data_dir))


def keyword_mentions_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct units per asset keyword and state."""
    return D.keyword_mentions_by_state(_damage(spark, data_dir))


def damage_type_by_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per raw (state, damage label)."""
    return D.damage_type_by_state_counts(_damage(spark, data_dir))


def top_category_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top damage label per known state."""
    return D.top_category_by_state(_damage(spark, data_dir))


def top_category_by_state_icons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top damage label per state, as icon addresses where known."""
    return D.top_category_by_state_icons(
        _damage(spark, data_dir), read_table(spark, data_dir, "category_icons")
    )


# Both report tables and tweets.

def place_advice_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per place advice counts and fatal casualties."""
    return P.place_advice_profile(_advice(spark, data_dir), _damage(spark, data_dir))


def place_coordinate_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode disagreement per place."""
    return P.place_coordinate_spread(_advice(spark, data_dir), _damage(spark, data_dir))


def fill_missing_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Damage coordinates, filled from source tweets."""
    return P.fill_missing_coordinates(_damage(spark, data_dir), _tweets(spark, data_dir))


def advice_counts_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advice reports per state and label, states derived from damage reports."""
    return P.advice_counts_by_state(_advice(spark, data_dir), _damage(spark, data_dir))


def report_tweet_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports traceable to a collected (and located) tweet, per table."""
    return P.report_tweet_coverage(_advice(spark, data_dir), _damage(spark, data_dir), _tweets(spark, data_dir))


def nearest_open_shelters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest open shelter per damaged place and day."""
    return N.nearest_open_shelters(_advice(spark, data_dir), _damage(spark, data_dir))


def local_witnesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """People who tweeted within ten kilometres of each damage location that day."""
    return N.local_witnesses(_damage(spark, data_dir), _tweets(spark, data_dir))


def casualty_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fatal reports of one place that follow each other closely, as incidents."""
    return I.casualty_incidents(_damage(spark, data_dir))


def toll_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead, injured and missing as known at the end of each day."""
    return I.toll_as_known(_damage(spark, data_dir))


def evacuation_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many people moved between map cells each day."""
    return N.evacuation_flows(_tweets(spark, data_dir))


def place_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one entry per place, with all its spellings, and return the table."""
    out = new_version(spark, "place_directory")
    write_table(P.place_directory(_advice(spark, data_dir), _damage(spark, data_dir)), out)
    return spark.read.parquet(out)


def daily_rising_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phrases whose share of tweets rose most over the day before."""
    return I.daily_rising_phrases(_tweets(spark, data_dir))


def geo_tweet_grid_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tweets, distinct tweets and users per one-degree cell."""
    return G.geo_tweet_grid_counts(_tweets(spark, data_dir))


# Time series.

def hourly_advice_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advice reports per label per hour."""
    return L.hourly_advice_counts(_advice(spark, data_dir))


def hourly_damage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Damage reports per label per hour."""
    return L.hourly_damage_counts(_damage(spark, data_dir))


def warning_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours from first warning to first sighting per place."""
    return L.warning_lead_time(_advice(spark, data_dir))


def daily_casualty_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Casualty totals per day."""
    return L.daily_casualty_totals(_damage(spark, data_dir))


def label_latency_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelling delay per table and day."""
    return L.label_latency_by_day(_advice(spark, data_dir), _damage(spark, data_dir))


# Audits and cleaning.

def parse_casualty_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each raw count text reads."""
    return Q.parse_casualty_counts(_damage(spark, data_dir))


def label_vocabulary_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw labels, frequencies and matches."""
    return Q.label_vocabulary_audit(_advice(spark, data_dir), _damage(spark, data_dir))


def label_confidence_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labeller agreement per raw label of both tables."""
    return Q.label_confidence_by_type(_advice(spark, data_dir), _damage(spark, data_dir))


def missing_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and 'Nan' counts per text column."""
    return Q.missing_value_audit(
        {"damage_reports": _damage(spark, data_dir), "advice_reports": _advice(spark, data_dir)}
    )


def unit_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units whose judgments disagree."""
    return Q.unit_label_conflicts(_damage(spark, data_dir))


def latest_unit_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated damage table (latest judgment per unit) and return it."""
    out = new_version(spark, "latest_unit_labels")
    write_table(Q.latest_unit_labels(_damage(spark, data_dir)), out)
    return spark.read.parquet(out)


def clean_damage_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one cleaned record per labelled damage unit and return the table."""
    out = new_version(spark, "damage_clean")
    write_table(I.clean_damage_reports(_damage(spark, data_dir), _tweets(spark, data_dir)), out)
    return spark.read.parquet(out)


def quarantine_unparsed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed damage table and the quarantined rows; return the quarantine."""
    out = new_version(spark, "damage_quarantine")
    damage = _damage(spark, data_dir)
    write_table(typed_damage(damage), f"{out}/typed")
    write_table(Q.quarantine_unparsed_counts(damage), f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def load_damage_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the delivered damage reports by name, parse counts, write the typed table."""
    out = new_version(spark, "damage_typed")
    delivered = _delivered(spark, data_dir, "damage")
    write_table(typed_damage(delivered), out)
    return spark.read.parquet(out)


def load_advice_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the delivered advice reports by name and write the typed table."""
    out = new_version(spark, "advice_typed")
    write_table(_delivered(spark, data_dir, "advice"), out)
    return spark.read.parquet(out)


# Sub-events.

def cluster_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct tweet location with its location group."""
    return E.cluster_points(E.fit_sub_events(_tweets(spark, data_dir)))


def label_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each location group's name."""
    tweets = _tweets(spark, data_dir)
    return E.label_clusters(spark, tweets, E.fit_sub_events(tweets).groups)


def color_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each location group's display colour."""
    return E.color_clusters(_tweets(spark, data_dir))


def sub_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named, coloured sub-event points, written as JSON records for the map.

    The fitted group centres are saved beside the points, so other views can
    reuse the same groups and colours.
    """
    tweets = _tweets(spark, data_dir)
    out = new_version(spark, "sub_events")
    model = E.fit_sub_events(tweets)
    model.groups.save(spark, f"{out}/groups")
    write_records(E.sub_events(spark, tweets, model), f"{out}/points")
    return read_sub_events(spark, f"{out}/points", fmt="jsonl")


def sub_event_legend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legend entry per sub-event group."""
    tweets = _tweets(spark, data_dir)
    return E.sub_event_legend(E.sub_event_points(spark, tweets, E.fit_sub_events(tweets)))


def sub_event_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tweets per sub-event colour per day."""
    tweets = _tweets(spark, data_dir)
    return E.sub_event_timeline(tweets, E.fit_sub_events(tweets).groups)


def cluster_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within-group spread for k from 2 to 10."""
    return E.cluster_count_sweep(spark, _tweets(spark, data_dir))


def read_stored_sub_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored sub-event points, read with a fixed schema."""
    return read_sub_events(spark, table_path(data_dir, "stored_sub_events"), fmt="parquet")


def stored_sub_event_legend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legend of the stored sub-event points."""
    return E.stored_sub_event_legend(read_table(spark, data_dir, "stored_sub_events"))


# Streams over the table files of a data folder.

# Version of the streaming plans. A checkpoint only resumes the plan that
# wrote it, so a change to a stream's plan bumps this and starts new state.
STREAM_PLAN_VERSION = 5


def _stream_state(spark: SparkSession, name: str, data_dir: str, table: str) -> str:
    source = f"{data_dir.rstrip('/')}/{table}"
    key = hashlib.sha1(f"{source}|v{STREAM_PLAN_VERSION}".encode()).hexdigest()[:16]
    return f"{job_dir(spark, name)}/{key}"


def stream_source(data_dir: str, table: str) -> str:
    """Where a stream finds the table's files, whether the table is one file or a folder of part files.

    A streaming source must be a folder or a pattern; this pattern matches the table's name only.
    """
    return f"{data_dir.rstrip('/')}/{table}.parque[t]"


def _stream(view, name: str, table: str):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return view(spark, stream_source(data_dir, table), _stream_state(spark, name, data_dir, table))

    run.__name__ = name
    run.__doc__ = view.__doc__
    return run


stream_advice_counts = _stream(S.stream_advice_counts, "stream_advice_counts", "advice_reports")
stream_casualty_totals = _stream(S.stream_casualty_totals, "stream_casualty_totals", "damage_reports")
stream_sighting_places = _stream(S.stream_sighting_places, "stream_sighting_places", "advice_reports")
stream_top_category_by_state = _stream(
    S.stream_top_category_by_state, "stream_top_category_by_state", "damage_reports"
)
stream_hourly_tweet_counts = _stream(S.stream_hourly_tweet_counts, "stream_hourly_tweet_counts", "geo_tweets")
stream_hourly_tweet_counts_watermarked = _stream(
    S.stream_hourly_tweet_counts_watermarked, "stream_hourly_tweet_counts_watermarked", "geo_tweets"
)
stream_late_tweets = _stream(S.stream_late_tweets, "stream_late_tweets", "geo_tweets")
stream_dedupe_geo_tweets = _stream(S.stream_dedupe_geo_tweets, "stream_dedupe_geo_tweets", "geo_tweets")


# Classifiers.

def damage_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Damage labels learnt from tweet text; the fitted model is saved."""
    return C.damage_type_classifier(
        _damage(spark, data_dir), f"{new_version(spark, 'damage_type_classifier')}/model"
    )


def advice_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advice labels learnt from tweet text; the fitted model is saved."""
    return C.advice_type_classifier(
        _advice(spark, data_dir), f"{new_version(spark, 'advice_type_classifier')}/model"
    )


def label_collected_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """A damage label and its measured confidence for every collected tweet; the fitted model is saved."""
    return C.label_collected_tweets(
        _damage(spark, data_dir), _tweets(spark, data_dir), f"{new_version(spark, 'tweet_labels')}/model"
    )


# Approximate analyses.

def approx_asset_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct units per asset keyword."""
    return X.approx_asset_mentions(_damage(spark, data_dir))


def approx_casualty_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate casualty median and 90th percentile per label."""
    return X.approx_casualty_quantiles(_damage(spark, data_dir))


def approx_place_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places with at least one percent of damage reports, in one pass."""
    return X.approx_place_heavy_hitters(_damage(spark, data_dir))


def approx_grid_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per one-degree cell."""
    return X.approx_grid_distinct_users(_tweets(spark, data_dir))


# Publishing.

DASHBOARD_JOB = "dashboard"


def refresh_dashboard_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both report tables once, publish the fifteen analyses as JSON records.

    Each delivery is scanned once: the few columns that the analyses need are
    first kept in memory, or on disk where that is short. Then one partitioned
    job writes all analyses into a new version under ``dashboard/results``. What
    a lost executor held is read again. A version becomes current once
    committed; :func:`current_dashboard_results` reads the newest.
    """
    results = f"{job_dir(spark, DASHBOARD_JOB)}/results/{version_name()}"
    advice, damage = (
        table.persist(StorageLevel.MEMORY_AND_DISK)
        for table in U.dashboard_inputs(_delivered(spark, data_dir, "advice"), typed_damage(_delivered(spark, data_dir, "damage")))
    )
    try:
        for table in (advice, damage):
            table.count()  # else executors that want a part before it is kept all read it themselves
        publish_records(U.dashboard_frames(advice, damage), results)
    finally:
        advice.unpersist()
        damage.unpersist()
    return read_published(spark, results)


def current_dashboard_results(spark: SparkSession) -> DataFrame | None:
    """The newest committed dashboard results as (analysis, record) rows; None before the first run."""
    latest = latest_version(spark, f"{job_dir(spark, DASHBOARD_JOB)}/results")
    return None if latest is None else read_published(spark, latest)
