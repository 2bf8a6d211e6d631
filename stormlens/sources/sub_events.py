"""Reading stored sub-event points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stormlens.schema import SUB_EVENTS_SCHEMA


def read_sub_events(spark: SparkSession, path: str, fmt: str = "json") -> DataFrame:
    """Read stored points with a fixed schema.

    ``fmt`` is ``json`` for one JSON array (or one object) per file,
    ``jsonl`` for JSON lines, or ``parquet``. Missing fields read as NULL.
    """
    reader = spark.read.schema(SUB_EVENTS_SCHEMA)
    if fmt == "json":
        return reader.option("multiLine", True).json(path)
    if fmt == "jsonl":
        return reader.json(path)
    if fmt == "parquet":
        return reader.parquet(path)
    raise ValueError(f"unsupported sub-event format: {fmt!r}")
