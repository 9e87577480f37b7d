"""Input parallelism for CPU-heavy per-row work."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_over_cores(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the session's cores when its input has fewer partitions.

    A Parquet file splits only at row-group boundaries, so a small table read
    from one file is one task.  Before expensive per-row work (parsing and
    typing landed lines) such input is spread over the cores; input that
    already has at least that many partitions -- any large table -- is left
    as it is, with no extra shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
