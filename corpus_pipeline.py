"""Prepare a document corpus for training, one stage after another.

Each stage reads what the one before it wrote. All but the last keep the
columns of the documents; the last returns them encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormlens.llm import queries, quality_rules, secrets, simhash
from stormlens.llm.byte_bpe import encode_texts
from stormlens.llm.decontaminate import benchmark_passages
from stormlens.sources.tables import table_path
from stormlens.workspace import new_version


def drop_poor_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules together find good."""
    return quality_rules.keep_good(docs, "text")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_first(docs, "doc_id", "text", shingle=4, distance=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest")
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    found = benchmark_passages(docs.select(digest, "text"), "digest", "text", benchmark, "item_id", "text", window=10)
    return docs.join(found.where("n_hit > 0").select("digest").distinct(), digest == F.col("digest"), "left_anti")


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets in their text masked."""
    return secrets.mask_secrets(docs, "text", new_version(spark, "secrets_ledger"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document's token ids (packed as little-endian unsigned 32-bit integers), and whether they decode to its text."""
    keep = {c: F.col(f"`{c}`") for c in ("doc_id", "lang", "source", "text")}
    encoded = encode_texts(docs, "text", keep, queries.multilingual_ranks())
    intact = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.select("doc_id", "lang", "source", "n_tokens", "ids", intact.alias("intact"))


STAGES = [
    ("quality rules", drop_poor_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret scans", mask_secrets),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir`` and return what the last one wrote."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    folder = new_version(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        written = f"{folder}/stage{number}"
        stage(spark, docs, data_dir).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
