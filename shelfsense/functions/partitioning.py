"""Partitioning helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Spread rows over all task slots before CPU-heavy per-row work.

    A small input file is scanned as a single partition, which would run the
    whole text pipeline in one task.  When the input has fewer partitions
    than the cluster's default parallelism it is hash-partitioned (on
    ``keys`` if given) into that many; larger inputs keep their scan
    partitions and pay no shuffle.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= slots:
        return df
    return df.repartition(slots, *keys) if keys else df.repartition(slots)
