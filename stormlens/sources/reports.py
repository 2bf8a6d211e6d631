"""Loading delivered report files and conforming them to the typed schema.

Deliveries come as CSV with a header, in the labelling service's column
names or in the library's own, or as Parquet. Columns are matched by name,
never by position, since the column order and extra columns of a delivery
are unknown. Text is kept byte for byte: ``Nan`` stays ``Nan`` and nothing
is trimmed or recased, because several analyses count those values apart.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stormlens.functions.counts import parse_count
from stormlens.functions.time import parse_time
from stormlens.schema import (
    ADVICE_SCHEMA,
    ADVICE_SOURCE_NAMES,
    DAMAGE_SCHEMA,
    DAMAGE_SOURCE_NAMES,
    TYPED_DAMAGE_SCHEMA,
)

# Whole-field text read as NULL besides empty fields; a control character
# that never occurs in delivered text.
CSV_NULL_MARKER = "\u0001"

SCHEMAS = {"damage": (DAMAGE_SCHEMA, DAMAGE_SOURCE_NAMES), "advice": (ADVICE_SCHEMA, ADVICE_SOURCE_NAMES)}


def _read_raw(spark: SparkSession, path: str, fmt: str, multiline: bool) -> DataFrame:
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "csv":
        # Every CSV column is read as text and typed by name below: type
        # inference would turn a count column holding 'Nan' into a string
        # anyway, and costs an extra pass over the data. An empty field
        # reads as NULL and a quoted "" as the empty string; the default
        # null marker (the empty string) would turn both into NULL.
        return (
            spark.read.option("header", True)
            .option("inferSchema", False)
            .option("nullValue", CSV_NULL_MARKER)
            .option("multiLine", multiline)
            .option("escape", '"')
            .option("mode", "PERMISSIVE")
            .csv(path)
        )
    raise ValueError(f"unsupported report format: {fmt!r}")


def _typed(c: F.Column, source_type: T.DataType, target: T.DataType) -> F.Column:
    if source_type == target:
        return c
    if isinstance(target, T.StringType):
        return c.cast("string")
    if isinstance(target, T.TimestampType) and isinstance(source_type, T.StringType):
        return parse_time(c)
    return c.try_cast(target)


def conform(df: DataFrame, schema: T.StructType, names: Mapping[str, Sequence[str]]) -> DataFrame:
    """Select and type the columns of ``schema`` from ``df`` by name (see :func:`conform_columns`)."""
    return df.select(*conform_columns(df, schema, names))


def conform_columns(df: DataFrame, schema: T.StructType, names: Mapping[str, Sequence[str]]) -> list[F.Column]:
    """The columns of ``schema`` as expressions over ``df``, found by name and typed.

    For each target column the first present source name in ``names`` is
    used, matched exactly or else ignoring case; absent columns become typed
    NULLs and unknown ones are dropped.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    folded = {}
    for name in present:
        folded.setdefault(name.lower(), name)
    cols = []
    for field in schema.fields:
        candidates = names.get(field.name, (field.name,))
        source = next((n for n in candidates if n in present), None)
        if source is None:
            source = next((folded[n.lower()] for n in candidates if n.lower() in folded), None)
        if source is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            cols.append(_typed(F.col(f"`{source}`"), present[source], field.dataType).alias(field.name))
    return cols


def unread_values(spark: SparkSession, path: str, kind: str, fmt: str = "csv", multiline: bool = True) -> DataFrame:
    """How many values of each typed column a delivery has that cannot be read and become NULL.

    Returns one row per number or time column: ``column`` and ``count``.
    """
    schema, names = SCHEMAS[kind]
    raw = _read_raw(spark, path, fmt, multiline)
    texts = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    both = raw.select(F.struct(*conform_columns(raw, texts, names)).alias("text"), F.struct(*conform_columns(raw, schema, names)).alias("typed"))
    typed = [f.name for f in schema.fields if not isinstance(f.dataType, T.StringType)]
    lost = (F.count(F.when(F.col(f"text.{n}").isNotNull() & F.col(f"typed.{n}").isNull(), 1)).alias(n) for n in typed)
    return both.agg(*lost).unpivot([], typed, "column", "count")


def read_reports(
    spark: SparkSession, path: str, kind: str, fmt: str = "csv", multiline: bool = True
) -> DataFrame:
    """Read a delivery of ``kind`` ('damage' or 'advice') and conform it.

    Times without a zone are UTC; :func:`unread_values` counts what cannot be
    read.

    ``multiline`` lets quoted tweets span lines; it stops Spark from
    splitting a CSV file, so large deliveries should arrive as many files.
    """
    schema, names = SCHEMAS[kind]
    return conform(_read_raw(spark, path, fmt, multiline), schema, names)


def typed_damage(damage: DataFrame) -> DataFrame:
    """The typed damage table: raw count text as ``people_raw``, parsed ``people``."""
    out = damage.withColumnRenamed("people", "people_raw").withColumn(
        "people", parse_count("people_raw")
    )
    return out.select(*[f.name for f in TYPED_DAMAGE_SCHEMA.fields])
