"""Durable outputs of streaming queries, as plain Parquet tables.

An update-mode aggregation emits the rows that each micro-batch changed. They
are appended with the batch's number, and the current result is the latest row
per key. A batch replayed after a failure carries the same rows as its first
attempt, so a second copy changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch"


def append_changes(path: str) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function that appends each batch's changed rows to the table at ``path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("append").parquet(path)

    return write


def latest_rows(spark: SparkSession, path: str, keys: Sequence[str], schema: T.StructType) -> DataFrame:
    """The latest row per key (the latest row of all without ``keys``) of a table that :func:`append_changes` wrote."""
    changes = read_appended(spark, path, T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())]))
    row = F.max_by(F.struct(*schema.names), BATCH).alias("row")
    return changes.groupBy(*(F.col(k).alias(f"key_{k}") for k in keys)).agg(row).where("row IS NOT NULL").select("row.*")


def read_appended(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows committed so far to the table at ``path``; none if nothing was written yet."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
