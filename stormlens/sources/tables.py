"""Reading the Parquet tables of a data folder with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stormlens.schema import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def delivery(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """Path and format of a delivered table: ``<name>.csv`` where there is one, else ``<name>.parquet``."""
    csv = f"{data_dir.rstrip('/')}/{name}.csv"
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(csv)
    if folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return csv, "csv"
    return table_path(data_dir, name), "parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema.

    The schema is given rather than inferred, so Spark plans the scan
    without opening footers up front, and only the columns a query uses
    are read.
    """
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))
