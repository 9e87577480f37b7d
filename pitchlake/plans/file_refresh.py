"""A match table that follows a folder of delivered CSV files.

Every refresh compares the folder's listing with a ledger of the files read so
far and reads only files that are new or have another size or modification
time.  Their rows go to a folder of their own; rows already stored are never
written again.  The new ledger says for every file which refresh read it last,
so rows of changed and vanished files drop out.  Writing the ledger is the last
step: until then readers see the table as it was, and a refresh that failed
can simply run again.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchlake import schema as S
from pitchlake.operators.joins import broadcast_if_small
from pitchlake.sources import csv_files, landing

_LINE = [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
_REFRESH = T.StructField("refresh", T.IntegerType())
ROWS = T.StructType([*_LINE, *(T.StructField(*f) for f in S.MATCH_FIELDS), *(T.StructField(n, T.StringType()) for n in S.EXTRA_TEXT_COLUMNS), _REFRESH])
QUARANTINE = T.StructType([*_LINE, T.StructField("line", T.StringType()), T.StructField("reason", T.StringType()), _REFRESH])
LEDGER_SCHEMA = "file_name string, modified_at timestamp, size long, refresh int, stored_in string"


def _ledger_path(spark: SparkSession, table: str) -> str | None:
    """Folder of the newest complete ledger; their names sort by refresh."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table}/ledger/*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return max((f.getPath().getParent().toString() for f in found or []), default=None)


def read_ledger(spark: SparkSession, table: str) -> DataFrame:
    """(file_name, modified_at, size, refresh, stored_in) of every file whose rows are in the table."""
    path = _ledger_path(spark, table)
    return spark.read.schema(LEDGER_SCHEMA).parquet(path) if path else spark.createDataFrame([], LEDGER_SCHEMA)


def _read_stored(spark: SparkSession, table: str, what: str, schema: T.StructType) -> DataFrame:
    ledger = read_ledger(spark, table).select("file_name", "refresh", "stored_in")
    folders = [r.stored_in for r in ledger.select("stored_in").distinct().collect()]  # one for each refresh still in use
    if not folders:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(*[f"{table}/{folder}/{what}" for folder in folders])
    return rows.join(broadcast_if_small(ledger.drop("stored_in")), ["file_name", "refresh"], "left_semi").select(*schema.names)


def read_matches(spark: SparkSession, table: str) -> DataFrame:
    """The match table: accepted rows of the files present at the last refresh, each with the refresh that read it."""
    return _read_stored(spark, table, "rows", ROWS)


def read_quarantine(spark: SparkSession, table: str) -> DataFrame:
    """Refused lines of the same files with file, line and reason."""
    return _read_stored(spark, table, "quarantine", QUARANTINE)


def refresh_matches(spark: SparkSession, folder: str, table: str) -> int:
    """Bring the match table at ``table`` up to date with the CSV files below ``folder``; returns how many it read.

    Parsing and quarantine are those of ``landing.typed_lines``.  Files not named ``*.csv`` are ignored.
    """
    ledger = read_ledger(spark, table)
    known = ledger.select("file_name", "refresh", "stored_in", F.col("modified_at").alias("known_at"), F.col("size").alias("known_size"))
    same = F.col("modified_at").eqNullSafe(F.col("known_at")) & F.col("size").eqNullSafe(F.col("known_size"))
    files = csv_files.list_files(spark, folder).join(known, "file_name", "left").withColumn("same", same).checkpoint()
    paths = [r.path for r in files.where("not same").select("path").collect()]  # the scan takes them by name
    if not paths and files.count() == ledger.count():
        return 0
    last = _ledger_path(spark, table)
    number = int(last.rsplit("/", 1)[-1].split("-")[0]) + 1 if last else 1
    stored_in = f"refresh-{number:06d}-{uuid.uuid4().hex[:12]}"
    if paths:
        typed = landing.typed_lines(*csv_files.read_lines(spark, folder, paths)).withColumn("refresh", F.lit(number))
        typed.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            typed.where("reason is null").select(*ROWS.names).write.parquet(f"{table}/{stored_in}/rows")
            typed.where("reason is not null").select(*QUARANTINE.names).write.parquet(f"{table}/{stored_in}/quarantine")
        finally:
            typed.unpersist()
    files.select("file_name", "modified_at", "size", F.when(F.col("same"), F.col("refresh")).otherwise(number).alias("refresh"),
                 F.when(F.col("same"), F.col("stored_in")).otherwise(stored_in).alias("stored_in")).write.parquet(
        f"{table}/ledger/{number:06d}-{uuid.uuid4().hex[:12]}")
    return len(paths)
