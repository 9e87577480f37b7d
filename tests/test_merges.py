"""Merges keep all rows wherever the table lies, and for any session settings."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from pitchlake import schema as S
from pitchlake.session import run_folder
from pitchlake.sources import lake, landing, tables


@pytest.fixture(scope="module")
def two(spark, small):
    """Two matches of one month, made up from one delivered row."""
    row = tables.match_records(spark, small).where("HomeTeam is not null and AwayTeam is not null").limit(1)
    return [row.withColumn(S.HOME_TEAM, F.lit(name)).withColumn(S.DATE, F.lit(dt.date(2020, 1, day))) for name, day in (("One", 3), ("Two", 4))]


def test_partitioned_replace_leaves_no_old_date(spark, two):
    name, location = f"replaced.t{uuid.uuid4().hex[:8]}", run_folder(spark, "replaced")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        for part in two:
            lake.replace_partitioned_table(part, name, location)
        assert [r[0] for r in lake.scan_table(spark, name).select(S.HOME_TEAM).collect()] == ["Two"]
        # every load has a folder of its own, and the table's files all lie in the latest
        (file,) = spark.table(name).inputFiles()
        assert spark.read.parquet(file.rsplit("/", 2)[0]).count() == 1
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")


def test_counts_that_fit_an_int_are_accepted(spark):
    cells = ["1234567890", "0000000003", "3.0", "-1", "2147483648", "99999999999", "3.7", "abc", None]
    df = spark.createDataFrame([(c,) for c in cells], "cell string")
    value = landing._as_count(F.col("cell"))
    bad = F.col("cell").isNotNull() & value.isNull()
    assert [tuple(r) for r in df.select(value, bad).collect()] == [
        (1234567890, False), (3, False), (3, False), (-1, False), (None, True), (None, True), (None, True), (None, True), (None, False)]
