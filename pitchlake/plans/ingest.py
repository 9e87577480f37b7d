"""Ingest, warehouse and full-refresh jobs.

``ingest_landing`` turns landed CSV lines into typed match rows in the raw
zone, quarantining bad lines and refusing files not named ``*.csv``.
``warehouse_load`` registers the raw zone as an external table and rebuilds
the date-partitioned table from it.  ``monthly_refresh`` runs ingest,
warehouse and season jobs in order under one ``LakeConfig`` and stops at the
first failure (an exception propagates; later steps never start).
"""

from __future__ import annotations

from urllib.parse import quote_plus

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchlake import schema as S
from pitchlake.plans.jobs import LakeConfig, season_job
from pitchlake.operators.joins import broadcast_if_small
from pitchlake.operators.partitioning import spread_over_cores
from pitchlake.sources import csv_files, lake, landing

LANDING_OBJECT = "landing_ingest"


def ingest_landing(spark: SparkSession, lines: DataFrame, cfg: LakeConfig, name: str = LANDING_OBJECT
                   ) -> DataFrame:
    """Ingest landed files; returns the accepted rows as written to the raw zone.

    Writes ``raw/<name>``, ``quarantine/<name>_lines`` (file, line, text and
    reason) and ``quarantine/<name>_files`` (refused files).  A rerun replaces
    all three objects.
    """
    _publish_typed(landing.typed_lines(lines), cfg, name)
    lake.publish(landing.rejected_files(lines), cfg.root, cfg.quarantine_zone, f"{name}_files")
    return lake.read_object(spark, cfg.root, cfg.raw_zone, name)


def _publish_typed(typed: DataFrame, cfg: LakeConfig, name: str) -> None:
    """Parse once, then split into the accepted and quarantined outputs."""
    typed = typed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        lake.publish(landing.accepted_rows(typed), cfg.root, cfg.raw_zone, name)
        lake.publish(landing.quarantined_lines(typed), cfg.root, cfg.quarantine_zone, f"{name}_lines")
    finally:
        typed.unpersist()


def ingest_csv_files(spark: SparkSession, path: str, cfg: LakeConfig, name: str = "csv_files") -> DataFrame:
    """Ingest a folder of CSV match files, each with a header layout of its own; returns the accepted rows.

    Besides what the landing ingest refuses, a line is quarantined for a date or a
    price that can't be read.  Files of another name are skipped, and a single
    file named by ``path`` has to be a ``*.csv`` file.  A rerun replaces the objects
    ``raw/<name>`` and ``quarantine/<name>_lines``.
    """
    lines, first_lines = csv_files.read_lines(spark, path)
    _publish_typed(landing.typed_lines(lines, first_lines, must_fit=(T.IntegerType, T.DoubleType, T.DateType)), cfg, name)
    return lake.read_object(spark, cfg.root, cfg.raw_zone, name)


def warehouse_load(spark: SparkSession, cfg: LakeConfig) -> DataFrame:
    """External table over ``raw/*.parquet``, then the partitioned table rebuilt from all of it.

    The external table declares the 40 raw-lake columns; objects written by
    the landing ingest lack the three lake columns, which read as NULL.
    """
    glob = f"{cfg.root.rstrip('/')}/{cfg.raw_zone}/*.parquet"
    external = lake.external_table(spark, cfg.external_table, glob, schema=S.RECORD_SCHEMA)
    lake.replace_partitioned_table(external.select(*S.RECORD_COLUMNS), cfg.partitioned_table,
                                   cfg.table_location(cfg.partitioned_table), cfg.partition_by)
    return lake.scan_table(spark, cfg.partitioned_table, S.RECORD_COLUMNS)


def monthly_refresh(spark: SparkSession, records: DataFrame, lines: DataFrame, cfg: LakeConfig) -> DataFrame:
    """Ingest, warehouse and season jobs in order as one full reload.

    The raw zone holds the delivered match rows (``raw/match_records``) and
    the rows accepted from landed files (``raw/landing_ingest``); the season
    table is rebuilt from the partitioned table, so it reflects exactly the
    objects now in the raw zone.
    """
    lake.publish(records.select(*S.RECORD_COLUMNS), cfg.root, cfg.raw_zone, "match_records")
    ingest_landing(spark, lines, cfg)
    warehoused = warehouse_load(spark, cfg)
    return season_job(spark, warehoused, cfg)


# Per-file conversion of landed CSV files to Parquet -----------------------------------------

OBJECT = "source_object"


def converted_object_name(file_name: str) -> str:
    """Folder of a converted file: its whole name, URL-encoded with ``~`` for ``%``, so no two files share one."""
    return f"{OBJECT}=" + quote_plus(file_name).replace("~", "%7E").replace("%", "~")


def _object_key(file_name: Column) -> Column:
    """``converted_object_name`` without its prefix, as a column."""
    return F.replace(F.replace(F.url_encode(file_name), F.lit("%"), F.lit("~")), F.lit("*"), F.lit("~2A"))


def check_csv_name(file_name: str) -> None:
    if not file_name.endswith(".csv"):
        raise ValueError(f"not a CSV file name: {file_name}")


def _layouts(lines: DataFrame) -> DataFrame:
    """Per file: its object, its header names in alphabetical order and the field each stands for.

    A name that repeats an earlier one, whatever the case, gets its position appended.
    """
    lowered = F.transform("names", F.lower)
    unique = F.transform("names", lambda n, i: F.when(F.array_contains(F.slice(lowered, F.lit(1), i), F.lower(n)),
                                                      F.concat(n, F.lit("_"), i + 1)).otherwise(n))
    fields = F.array_sort(F.transform(unique, lambda n, i: F.struct(n.alias("name"), (i + 1).alias("place"))))
    return (landing.headers(lines).select("file_name", fields.alias("header"))
            .select("file_name", _object_key(F.col("file_name")).alias(OBJECT),
                    F.col("header.name").alias("layout"), F.col("header.place").alias("places")))


def convert_landing_files(spark: SparkSession, lines: DataFrame, out_root: str) -> DataFrame:
    """Write each ``.csv`` landed file as its own Parquet object below ``out_root``.

    An object has one text column per header name (as written, in alphabetical
    order) and one row per non-blank data line; missing trailing fields are
    NULL.  Files with the same header names, in any order, are written by one
    job, which spreads a very large file over several tasks.  Converting a file
    again replaces its object and leaves the others alone.  Files not named
    ``*.csv`` are refused: their report row has status ``rejected_name`` and
    nothing is written for them (``convert_landing_file`` raises instead).

    Returns one row per landed file: status, rows written and header width.
    """
    csv = lines.where(landing.is_csv_name())
    heads = _layouts(csv)
    body = landing.clean_text(spread_over_cores(csv.where(F.col("line_no") > 1))).where(F.col("text") != "")
    cells = (body.select("file_name", landing.split_fields(F.col("text")).alias("fields"))
             .join(broadcast_if_small(heads), "file_name")
             .select(OBJECT, "layout", F.transform("places", lambda p: F.try_element_at("fields", p)).alias("cells"))
             .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        for (layout,) in heads.select("layout").distinct().collect():  # one row per set of header names
            same = cells.where(F.col("layout") == F.array(*map(F.lit, layout)))
            (same.select(OBJECT, *(F.col("cells")[i].alias(name) for i, name in enumerate(layout)))
             .hint("rebalance", OBJECT)
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(OBJECT).parquet(out_root))
    finally:
        cells.unpersist()

    counts = landing.clean_text(lines).groupBy("file_name").agg(
        F.count_if((F.col("line_no") > 1) & (F.col("text") != "")).alias("rows"))
    files = counts.join(heads.select("file_name", "layout"), "file_name", "left")
    # A partitioned write makes no folder for a file with a header only.
    for name, layout in files.where((F.col("rows") == 0) & F.col("layout").isNotNull()).select("file_name", "layout").toLocalIterator():
        empty = spark.createDataFrame([], T.StructType([T.StructField(n, T.StringType()) for n in layout]))
        empty.write.mode("overwrite").parquet(f"{out_root.rstrip('/')}/{converted_object_name(name)}")

    accepted = landing.is_csv_name()
    return files.select(
        "file_name",
        F.when(accepted, "converted").otherwise("rejected_name").alias("status"),
        F.when(accepted & F.col("layout").isNotNull(), F.col("rows")).otherwise(0).cast("bigint").alias("rows"),
        F.when(accepted, F.coalesce(F.size("layout"), F.lit(0))).otherwise(0).cast("int").alias("columns"))


def convert_landing_file(spark: SparkSession, lines: DataFrame, file_name: str, out_root: str) -> DataFrame:
    """Convert one named landed file; a name not ending in ``.csv`` raises ``ValueError``."""
    check_csv_name(file_name)
    return convert_landing_files(spark, lines.where(F.col("file_name") == file_name), out_root)
