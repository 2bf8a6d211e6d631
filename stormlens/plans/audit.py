"""Data-quality audits and cleaning steps for the report tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormlens.functions import count_problem, parse_count, trim_space
from stormlens.functions.predicates import MISSING_TEXT
from stormlens.schema import ADVICE_LABELS, DAMAGE_LABELS, DAMAGE_SCHEMA

# String columns audited per table.
AUDITED_COLUMNS = {
    "damage_reports": ("damage_type", "people", "asset", "place", "state", "tweet"),
    "advice_reports": ("advice_type", "tweet", "place"),
}


def parse_casualty_counts(damage: DataFrame) -> DataFrame:
    """Each distinct raw count text, the int it reads as, and its frequency."""
    return (
        damage.groupBy(F.col("people").alias("people_raw"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("people_raw", parse_count("people_raw").alias("people"), "rows")
    )


def quarantine_unparsed_counts(damage: DataFrame) -> DataFrame:
    """Rows whose count is present but gives no int, with the reason."""
    problem = count_problem("people")
    return damage.where(problem.isNotNull()).select(
        "unit_id", "tweet_id", "people", problem.alias("reason")
    )


def label_vocabulary_audit(
    advice: DataFrame,
    damage: DataFrame,
    advice_labels: Sequence[str] = ADVICE_LABELS,
    damage_labels: Sequence[str] = DAMAGE_LABELS,
) -> DataFrame:
    """Every raw label with its frequency, exactness and cleaned-up match."""
    rows = advice.select(F.lit("advice").alias("source"), F.col("advice_type").alias("label")).unionByName(
        damage.select(F.lit("damage").alias("source"), F.col("damage_type").alias("label"))
    )
    counts = rows.groupBy("source", "label").agg(F.count(F.lit(1)).alias("rows"))

    def lookup(labels: Sequence[str]):
        pairs = []
        for lab in labels:
            pairs += [F.lit(lab.lower()), F.lit(lab)]
        return F.create_map(*pairs)

    cleaned = F.lower(trim_space("label"))
    is_advice = F.col("source") == "advice"
    matched = F.when(
        F.col("label").isNotNull(),
        F.when(is_advice, F.try_element_at(lookup(advice_labels), cleaned)).otherwise(
            F.try_element_at(lookup(damage_labels), cleaned)
        ),
    )
    exact = F.coalesce(
        F.when(is_advice, F.col("label").isin(list(advice_labels))).otherwise(
            F.col("label").isin(list(damage_labels))
        ),
        F.lit(False),
    )
    return counts.select("source", "label", "rows", exact.alias("exact"), matched.alias("matched"))


def label_confidence_by_type(advice: DataFrame, damage: DataFrame, low: float = 0.5) -> DataFrame:
    """Labeller agreement per raw label of both tables.

    For each (source, label): rows, rows with a confidence, the mean and
    minimum confidence, and how many fall below ``low`` (labels the crowd
    barely agreed on, worth a second look before they feed the dashboard).
    """
    def rows(df: DataFrame, source: str, label: str, confidence: str) -> DataFrame:
        return df.select(
            F.lit(source).alias("source"), F.col(label).alias("label"), F.col(confidence).alias("confidence")
        )

    both = rows(advice, "advice", "advice_type", "advice_type_confidence").unionByName(
        rows(damage, "damage", "damage_type", "damage_type_confidence")
    )
    c = F.col("confidence")
    return both.groupBy("source", "label").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(c).alias("judged_rows"),
        F.avg(c).alias("mean_confidence"),
        F.min(c).alias("min_confidence"),
        F.count(F.when(c < low, 1)).alias("low_rows"),
    )


def missing_value_audit(
    tables: Mapping[str, DataFrame], columns: Mapping[str, Sequence[str]] = AUDITED_COLUMNS
) -> DataFrame:
    """NULL, exact ``Nan`` and ``Nan``-inside counts per (table, text column).

    Each table is scanned once by a single global aggregation; the one
    result row is then turned into one row per column.
    """
    out = None
    for source, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("rows")]
        for c in columns[source]:
            col = F.col(c)
            aggs += [
                F.count(F.when(col.isNull(), 1)).alias(f"{c}__null"),
                F.count(F.when(col == MISSING_TEXT, 1)).alias(f"{c}__nan"),
                F.count(F.when((col != MISSING_TEXT) & col.contains(MISSING_TEXT), 1)).alias(f"{c}__inside"),
            ]
        wide = df.agg(*aggs)
        entries = F.array(*[
            F.struct(
                F.lit(c).alias("column"),
                F.col(f"{c}__null").alias("null_rows"),
                F.col(f"{c}__nan").alias("nan_rows"),
                F.col(f"{c}__inside").alias("nan_inside_rows"),
            )
            for c in columns[source]
        ])
        part = wide.select(F.lit(source).alias("source"), "rows", F.explode(entries).alias("e")).select(
            "source",
            F.col("e.column").alias("column"),
            "rows",
            F.col("e.null_rows").alias("null_rows"),
            F.col("e.nan_rows").alias("nan_rows"),
            F.col("e.nan_inside_rows").alias("nan_inside_rows"),
        )
        out = part if out is None else out.unionByName(part)
    return out.withColumn(
        "known_rows", F.col("rows") - F.col("null_rows") - F.col("nan_rows") - F.col("nan_inside_rows")
    )


def unit_label_conflicts(damage: DataFrame) -> DataFrame:
    """Units judged with at least two distinct damage labels."""
    return (
        damage.groupBy("unit_id")
        .agg(
            F.array_sort(F.collect_set("damage_type")).alias("labels"),
            F.count(F.lit(1)).alias("rows"),
        )
        .where(F.size("labels") >= 2)
    )


def latest_unit_labels(damage: DataFrame) -> DataFrame:
    """The latest judgment(s) of each unit, with exact repeats collapsed.

    The latest time per unit is an aggregation combined map-side, so a unit
    judged millions of times costs one row per mapper. Rows are then kept by
    a semi-join on (unit, time): because the time is part of the key, a unit
    judged many times spreads over partitions instead of forming one hot
    key. Exact repeats collapse in a final distinct.
    """
    cols = [f.name for f in DAMAGE_SCHEMA.fields]
    latest = damage.groupBy("unit_id").agg(F.max("judged_at").alias("judged_at"))
    return damage.select(*cols).join(latest, ["unit_id", "judged_at"], "left_semi").select(*cols).distinct()
