"""Real CSV files: reading, typing, and a table that follows a folder.  All file contents are made up for the test."""

from __future__ import annotations

import os
import tempfile

import pytest

from pitchlake.plans import file_refresh, ingest
from pitchlake.plans.jobs import LakeConfig
from pitchlake.session import run_folder
from pitchlake.sources import csv_files


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="csv {files} +%20")


def write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as f:
        f.write(text)
    return path


def test_layouts_quotes_and_bad_lines(spark, folder):
    write(folder, "a/one +1.csv", '﻿HomeTeam,Date,FullTimeHomeTeamGoals,B365Over2.5Goals\r\n"Alder, ""N""",2020-01-02,3.0,1.5\r\n\r\nBirch,03/01/2020,NA,nan\r\n')
    write(folder, "b[2].csv", "Date,Notes,AwayTeam,MarketAvgDraw\n2020-01-04,3.0,Cedar ,abc\n2020-13-04,x,Elm,2\n2020-01-05,N/A,Fir,2\n2020-01-05,short\n")
    write(folder, "b[2].csv.part", "Date\n2020-01-01\n")
    write(folder, "none.csv", "")
    write(folder, "head.csv", "Date,HomeTeam\n")
    cfg = LakeConfig(root=run_folder(spark, "test-csv-files"))
    rows = {(r.file_name, r.line_no): r for r in ingest.ingest_csv_files(spark, folder, cfg).collect()}
    assert sorted(rows) == [("a/one +1.csv", 2), ("a/one +1.csv", 4), ("b[2].csv", 4)]
    first, second, third = (rows[k] for k in sorted(rows))
    assert (first.HomeTeam, str(first.Date), first.FullTimeHomeTeamGoals, first.B365_Over_2_5_Goals) == ('Alder, "N"', "2020-01-02", 3, 1.5)
    assert (str(second.Date), second.FullTimeHomeTeamGoals, second.B365_Over_2_5_Goals) == ("2020-01-03", None, None)
    assert (third.AwayTeam, third.Notes, third.HomeTeam, third.MarketAvgDraw) == ("Fir", None, None, 2.0)
    bad = spark.read.parquet(f"{cfg.root}/quarantine/csv_files_lines.parquet").collect()
    assert sorted((r.line_no, r.line, r.reason) for r in bad) == [
        (2, "2020-01-04,3.0,Cedar ,abc", "bad_value:MarketAvgDraw"), (3, "2020-13-04,x,Elm,2", "bad_value:Date"), (5, "2020-01-05,short", "field_count")]


def test_line_numbers_across_splits(spark, folder):
    for name, n in (("large.csv", 5000), ("small.csv", 3)):
        write(folder, name, "Notes\n" + "".join(f"line {i}{'x' * (i % 50)}\n" for i in range(2, n + 1)))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        lines, first = csv_files.read_lines(spark, folder)
        assert lines.rdd.getNumPartitions() > 10
        rows = lines.where("line_no > 1").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(rows) == 4999 + 2
    assert all(r.line.split("x")[0] == f"line {r.line_no}" for r in rows)
    assert sorted(map(tuple, first.collect())) == [("large.csv", 1, "Notes"), ("small.csv", 1, "Notes")]


def test_single_file_needs_a_csv_name(spark, folder):
    lines, _ = csv_files.read_lines(spark, write(folder, "x.csv", "a\nb"))
    assert sorted(map(tuple, lines.collect())) == [("x.csv", 1, "a"), ("x.csv", 2, "b")]
    with pytest.raises(ValueError, match="not a CSV file name"):
        csv_files.read_lines(spark, write(folder, "x.csv.part", "a\nb"))


def test_refresh_reads_only_what_changed(spark, folder):
    table = run_folder(spark, "test-refresh")

    def state():
        return {(r.file_name, r.line_no, r.HomeTeam, r.refresh) for r in file_refresh.read_matches(spark, table).collect()}

    assert state() == set()
    write(folder, "same.csv", "HomeTeam\nAlder\n")
    write(folder, "grows.csv", "HomeTeam\nBirch\n")
    write(folder, "goes.csv", "HomeTeam\nCedar\n")
    assert file_refresh.refresh_matches(spark, folder, table) == 3
    assert state() == {("same.csv", 2, "Alder", 1), ("grows.csv", 2, "Birch", 1), ("goes.csv", 2, "Cedar", 1)}
    assert file_refresh.refresh_matches(spark, folder, table) == 0

    earlier = file_refresh.read_matches(spark, table)
    write(folder, "grows.csv", "HomeTeam\nBirch\nElm\nx,y\n")
    os.remove(os.path.join(folder, "goes.csv"))
    write(folder, "new.csv", "HomeTeam\nFir\n")
    assert file_refresh.refresh_matches(spark, folder, table) == 2
    now = {("same.csv", 2, "Alder", 1), ("grows.csv", 2, "Birch", 2), ("grows.csv", 3, "Elm", 2), ("new.csv", 2, "Fir", 2)}
    assert state() == now and earlier.count() == 3
    assert [(r.file_name, r.line_no, r.reason) for r in file_refresh.read_quarantine(spark, table).collect()] == [("grows.csv", 4, "field_count")]

    os.remove(os.path.join(folder, "new.csv"))
    assert file_refresh.refresh_matches(spark, folder, table) == 0
    assert state() == {r for r in now if r[0] != "new.csv"}
    assert file_refresh.refresh_matches(spark, folder, table) == 0
