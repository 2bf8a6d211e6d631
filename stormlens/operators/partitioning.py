"""Partitioning helpers for CPU-heavy per-row stages."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_narrow(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over all cores when it has fewer partitions than cores.

    Per-row work such as tokenising, hashing or scoring runs one task per
    partition, so a small input stored as one large file would use a single
    core. Inputs that already have enough partitions are returned as they
    are, so large inputs are never reshuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
