"""Typed schemas, source-column names and the label vocabulary.

Label matching throughout the library is exact and case-sensitive; the
literals below are the labels the labelling service uses.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Advice labels, as the labelling service writes them.
SIGHTING = "A hurricane sighting has been reported"
WARNING = "A hurricane warning has been issued or has been lifted"
SHELTER = "A shelter is open or available"
OTHER = "Other"
ADVICE_LABELS = (SIGHTING, WARNING, SHELTER, OTHER)

# Damage labels, as the labelling service writes them.
DEAD = "People dead"
INJURED_DEAD = "People injured and dead"
BOTH = "Both people and infrastructure"
INJURED = "People injured"
MISSING = "People missing"
INFRA = "Infrastructure building bridge road etc damage"
NOT_DAMAGE = "Not damagerelated"
UNSPECIFIED = "Not specified maybe people or infrastructure"
DAMAGE_LABELS = (DEAD, INJURED_DEAD, BOTH, INJURED, MISSING, INFRA, NOT_DAMAGE, UNSPECIFIED)

# Label groups the analyses share.
FATAL = (DEAD, INJURED_DEAD, BOTH)  # casualties counted as dead
INJURY = (INJURED, INJURED_DEAD)  # casualties counted as injured
MISSING_ONLY = (MISSING,)
STRUCTURAL = (INFRA, NOT_DAMAGE, BOTH)  # reports that may name damaged infrastructure
RANK_EXCLUDED = (UNSPECIFIED, NOT_DAMAGE)  # ignored when ranking labels per state

# Casualty buckets: output name -> labels summed into it.
CASUALTY_BUCKETS = {"dead": FATAL, "injured": INJURY, "missing": MISSING_ONLY}

# Keyword lists, matched as case-sensitive substrings.
TRANSPORT_WORDS = ("airport", "subway", "taxi")
ASSET_WORDS = ("Subway", "Station", "Hospital", "Building")
BUILDING_WORDS = ("Building", "Complex")
LOSS_WORDS = ("Losses", "Worth Damage")

# The (state, label) pair dropped after ranking labels per state.
RANK_EXCLUDED_PAIRS = (("California", INFRA),)

# Marker size for map bubbles.
MARKER_SIZE = 50

# Display colours for sub-event groups, in order.
PALETTE = ("#FF0000", "#00FF00", "#0000FF", "#FF8000", "#7F00FF", "#B39500")

# English stop words removed before naming sub-events.
STOP_WORDS = (
    "a", "an", "and", "are", "at", "be", "by", "for", "from", "in", "is", "it", "my",
    "no", "not", "of", "on", "or", "our", "so", "the", "this", "to", "was", "we",
    "with", "you",
)

DAMAGE_SCHEMA = T.StructType([
    T.StructField("unit_id", T.LongType()),
    T.StructField("tweet_id", T.LongType()),
    T.StructField("damage_type", T.StringType()),
    T.StructField("damage_type_confidence", T.DoubleType()),
    T.StructField("people", T.StringType()),
    T.StructField("asset", T.StringType()),
    T.StructField("place", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("state", T.StringType()),
    T.StructField("tweet", T.StringType()),
    T.StructField("posted_at", T.TimestampType()),
    T.StructField("judged_at", T.TimestampType()),
])

# The typed damage table: raw count text kept beside the parsed count.
TYPED_DAMAGE_SCHEMA = T.StructType([
    T.StructField("unit_id", T.LongType()),
    T.StructField("tweet_id", T.LongType()),
    T.StructField("damage_type", T.StringType()),
    T.StructField("damage_type_confidence", T.DoubleType()),
    T.StructField("people_raw", T.StringType()),
    T.StructField("people", T.IntegerType()),
    T.StructField("asset", T.StringType()),
    T.StructField("place", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("state", T.StringType()),
    T.StructField("tweet", T.StringType()),
    T.StructField("posted_at", T.TimestampType()),
    T.StructField("judged_at", T.TimestampType()),
])

ADVICE_SCHEMA = T.StructType([
    T.StructField("unit_id", T.LongType()),
    T.StructField("tweet_id", T.LongType()),
    T.StructField("advice_type", T.StringType()),
    T.StructField("advice_type_confidence", T.DoubleType()),
    T.StructField("tweet", T.StringType()),
    T.StructField("place", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("posted_at", T.TimestampType()),
    T.StructField("judged_at", T.TimestampType()),
])

GEO_TWEETS_SCHEMA = T.StructType([
    T.StructField("tweet_id", T.LongType()),
    T.StructField("posted_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("user_handle", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("place", T.StringType()),
])

SUB_EVENTS_SCHEMA = T.StructType([
    T.StructField("event", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("color", T.StringType()),
])

ICONS_SCHEMA = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("icon_url", T.StringType()),
])

TABLE_SCHEMAS = {
    "damage_reports": DAMAGE_SCHEMA,
    "advice_reports": ADVICE_SCHEMA,
    "geo_tweets": GEO_TWEETS_SCHEMA,
    "stored_sub_events": SUB_EVENTS_SCHEMA,
    "category_icons": ICONS_SCHEMA,
}

# Column names accepted on load, per target column, in order of preference.
# The labelling service exports its own header names; files already in the
# library's naming are accepted as they are.
DAMAGE_SOURCE_NAMES = {
    "unit_id": ("unit_id", "_unit_id"),
    "tweet_id": ("tweet_id",),
    "damage_type": ("damage_type", "people_or_infrastructure"),
    "damage_type_confidence": ("damage_type_confidence", "people_or_infrastructure:confidence"),
    "people": ("people", "people_raw", "hom_many_injured_or_dead_if_people"),
    "asset": ("asset", "what_infrastructure_was_damaged_if_infrastructure"),
    "place": ("place", "where"),
    "latitude": ("latitude",),
    "longitude": ("longitude",),
    "state": ("state",),
    "tweet": ("tweet", "tweet_text"),
    "posted_at": ("posted_at", "tweet_created_at"),
    "judged_at": ("judged_at", "_last_judgment_at"),
}

ADVICE_SOURCE_NAMES = {
    "unit_id": ("unit_id", "_unit_id"),
    "tweet_id": ("tweet_id",),
    "advice_type": ("advice_type", "type_of_advice_or_caution"),
    "advice_type_confidence": ("advice_type_confidence", "type_of_advice_or_caution:confidence"),
    "tweet": ("tweet", "tweet_text"),
    "place": ("place", "where"),
    "latitude": ("latitude",),
    "longitude": ("longitude",),
    "posted_at": ("posted_at", "tweet_created_at"),
    "judged_at": ("judged_at", "_last_judgment_at"),
}
