"""Writing results: JSON records, typed tables and versioned publishing.

Nothing here deletes data. A rerun writes a new version folder; Spark's
output committer creates ``_SUCCESS`` only once every file of a version is
in place, so readers that take the newest version carrying ``_SUCCESS``
switch from the old results to the new ones atomically.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SUCCESS_MARKER = "_SUCCESS"


def json_record(df: DataFrame) -> Column:
    """Each row as one JSON object; NULL fields are written as ``null``."""
    return F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]), {"ignoreNullFields": "false"})


def write_records(df: DataFrame, path: str) -> None:
    """Write rows as JSON lines, keeping NULL fields, to a new folder."""
    df.write.mode("errorifexists").option("ignoreNullFields", False).json(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write rows as CSV with a header, keeping text byte for byte.

    Spark's CSV writer trims leading and trailing spaces unless told not
    to; NULL is written as an empty field and an empty string as ``""``,
    which the report reader reads back apart.
    """
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write a typed Parquet table to a new folder."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def publish_records(frames: Mapping[str, DataFrame], version_dir: str) -> None:
    """Write each frame as a JSON-records folder ``analysis=<name>``, in one job.

    The frames are stacked as (analysis, record) rows and written with one
    partitioned write, so shared inputs are planned once and the version
    commits as a whole.
    """
    stacked = None
    for name, df in frames.items():
        part = df.select(F.lit(name).alias("analysis"), json_record(df).alias("record"))
        stacked = part if stacked is None else stacked.unionByName(part)
    if stacked is None:
        raise ValueError("nothing to publish")
    stacked.write.mode("errorifexists").partitionBy("analysis").text(version_dir)
    fs, folder = _fs(stacked.sparkSession, version_dir)
    for name in frames:  # an analysis without rows has an empty folder
        fs.mkdirs(folder.suffix(f"/analysis={name}"))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def latest_version(spark: SparkSession, root: str) -> str | None:
    """The newest complete version folder under ``root``, or None."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return None
    done = []
    for status in fs.listStatus(p):
        child = status.getPath()
        if status.isDirectory() and fs.exists(child.suffix("/" + SUCCESS_MARKER)):
            done.append(child.toString())
    return max(done, key=lambda s: s.rsplit("/", 1)[-1]) if done else None


def read_published(spark: SparkSession, version_dir: str) -> DataFrame:
    """Read a published version back as (analysis, record) rows."""
    return (
        spark.read.option("basePath", version_dir)
        .text(f"{version_dir}/analysis=*")
        .select(F.col("analysis").cast("string"), F.col("value").alias("record"))
    )
