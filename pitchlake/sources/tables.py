"""Readers for the tables a job starts from.

Each table is a Parquet object ``<folder>/<name>.parquet``.  Reads are lazy,
so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def match_records(spark: SparkSession, folder: str) -> DataFrame:
    """The raw lake of delivered match rows (40 columns)."""
    return read_table(spark, folder, "match_records")


def competitions(spark: SparkSession, folder: str) -> DataFrame:
    """The register of competitions: comp_code, comp_name, country, kind, tier."""
    return read_table(spark, folder, "competitions")


def landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of newly landed CSV files: file_name, landed_at, line_no, line."""
    return read_table(spark, folder, "landing_lines")
