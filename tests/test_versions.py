"""Versions of re-delivered matches, and season totals over statistics stored as doubles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pitchlake import schema as S
from pitchlake.operators.cleaning import fill_stat_sentinel
from pitchlake.operators.current import latest_per_key, match_versions
from pitchlake.plans import jobs
from pitchlake.session import run_folder
from pitchlake.sources import lake, tables
from tests.compare import assert_same_rows, before_and_between_shuffles, spark_rows


def test_versions_skip_copies_and_keep_returns_to_earlier_values(spark):
    def delivery(day: int, goals: int | None, price: float, home: str | None = "A"):
        row = dict.fromkeys(S.RECORD_COLUMNS)
        row |= {S.DIVISION: "L", S.DATE: dt.date(2020, 1, 1), S.HOME_TEAM: home, S.AWAY_TEAM: "B",
                S.HOME_GOALS: goals, "B365Draw": price, S.LOADED_AT: dt.datetime(2020, 2, day)}
        return tuple(row[c] for c in S.RECORD_COLUMNS)

    nan = float("nan")
    rows = [delivery(1, 1, nan), delivery(1, 1, nan), delivery(2, 1, nan), delivery(3, None, nan),
            delivery(4, 1, nan), delivery(1, 2, 2.0, None), delivery(5, 2, 2.0, None)]
    found = match_versions(spark.createDataFrame(rows, S.RECORD_SCHEMA))
    got = {(r.HomeTeam, r.version): (r[S.HOME_GOALS], r.valid_from.day, r.valid_to and r.valid_to.day) for r in found.collect()}
    assert got == {("A", 1): (1, 1, 3), ("A", 2): (None, 3, 4), ("A", 3): (1, 4, None), (None, 1): (2, 1, None)}


def test_versions_shuffle_whole_rows_once(spark, small):
    parts = before_and_between_shuffles(match_versions(tables.match_records(spark, small)))
    assert len(parts) == 2 and "Sort" not in parts[-1]


def test_latest_rows_are_picked_without_sorting_input_splits(spark, small):
    parts = before_and_between_shuffles(latest_per_key(tables.match_records(spark, small)))
    assert len(parts) == 2 and "Sort" not in parts[-1]


def test_season_job_reads_a_table_of_doubles_by_name(spark, small):
    records = tables.match_records(spark, small).where(F.col(S.DATE) >= "2015-01-01")
    doubles = records.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(float("nan"))) for c in S.STAT_COLUMNS})
    cfg = jobs.LakeConfig(root=run_folder(spark, "test-doubles"), partition_by=(S.SEASON,), partitioned_table="lake.test_doubles")
    lake.replace_partitioned_table(doubles, cfg.partitioned_table, cfg.table_location(cfg.partitioned_table), cfg.partition_by)
    found = spark_rows(jobs.season_job_from_table(spark, cfg.partitioned_table, cfg))
    plain = jobs.LakeConfig(root=run_folder(spark, "test-whole"), season_table="test_whole_season")
    assert_same_rows(spark_rows(jobs.season_job(spark, records, plain)), found)


def test_sentinel_fills_null_and_nan(spark):
    found = fill_stat_sentinel(spark.createDataFrame([(1.0,), (None,), (float("nan"),)], "HomeTeamShots double"))
    assert sorted(r[0] for r in found.collect()) == [-1.0, -1.0, 1.0]
