"""Input tables and joins shared by the corpus jobs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.session import ensure_checkpoint_dir

# Key columns of 8 to 40 bytes a row: at most about 40 MB are broadcast.
BROADCAST_ROWS = 1_000_000
# Whole texts go to Python in batches of so many rows; a batch is held by Spark and by Python at once.
TEXTS_PER_BATCH = 500


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared checkpoint folder, so later steps survive lost executors."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def keys_for_join(keys: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Narrow, stored ``keys`` marked for broadcast if they are at most ``rows``; more are joined by shuffle."""
    return F.broadcast(keys) if keys.limit(rows + 1).count() <= rows else keys.hint("merge")


@contextmanager
def small_text_batches(spark: SparkSession, rows: int = TEXTS_PER_BATCH) -> Iterator[None]:
    """Jobs run inside hand Python at most ``rows`` rows at once; the session's own setting returns afterwards."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = int(spark.conf.get(name))
    spark.conf.set(name, min(before, rows) if before > 0 else rows)
    try:
        yield
    finally:
        spark.conf.set(name, before)
