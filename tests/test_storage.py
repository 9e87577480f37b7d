"""Lake zones, catalog tables and file sinks: exact round trips on small frames."""

from __future__ import annotations

import contextlib
import datetime as dt
import glob
import io
import math
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pitchlake import schema as S
from pitchlake.plans import jobs, queries as q
from pitchlake.session import run_folder
from pitchlake.sources import lake, tables
from tests.compare import assert_same_rows


def records(spark, rows):
    """40-column match rows from (date, division, home, away, home goals, odds) tuples."""
    data = []
    for i, (d, div, home, away, hg, odds) in enumerate(rows):
        row = {c: None for c in S.RECORD_COLUMNS}
        row.update({S.DATE: dt.date.fromisoformat(d), S.SEASON: "2019-2020", S.DIVISION: div,
                    S.HOME_TEAM: home, S.AWAY_TEAM: away, S.HOME_GOALS: hg, "B365HomeTeam": odds,
                    S.SOURCE_FILE: f"raw/{div}.csv", S.LOADED_AT: dt.datetime(2020, 1, 1, 12, 0, 0, 123456 + i)})
        data.append(tuple(row[c] for c in S.RECORD_COLUMNS))
    return spark.createDataFrame(data, S.RECORD_SCHEMA)


# Made-up rows with awkward values: commas, surrounding spaces, quotes, NULL and NaN.
ODD_ROWS = [
    ("2019-08-10", "C1", "Alder, North", " Birch ", 2, 1.5),
    ("2019-08-10", "C1", 'Cedar "C"', "Alder, North", None, float("nan")),
    ("2019-08-11", "C2", "Elm", None, 0, None),
    ("2020-03-01", "C2", "Elm", "Fir", 3, 2.25),
    ("2020-05-31", "C2", "Fir", "Elm", 1, 1.01),
]


def rows_of(df):
    return [tuple(r) for r in df.select(*S.RECORD_COLUMNS).collect()]


def test_publish_replaces_object(spark):
    root = run_folder(spark, "test-publish")
    df = records(spark, ODD_ROWS)
    lake.publish(df, root, "raw", "matches")
    later = df.where(F.col(S.DATE) >= "2020-01-01")
    lake.publish(later, root, "raw", "matches")
    assert_same_rows(rows_of(lake.read_object(spark, root, "raw", "matches")), rows_of(later))


def test_external_table_over_glob_sees_new_objects(spark):
    root = run_folder(spark, "test-external")
    df = records(spark, ODD_ROWS)
    names = lake.publish_split(df.where(F.col(S.DIVISION) == "C1"), root, "raw", S.DIVISION)
    assert names == ["C1"]
    assert os.path.exists(f"{root}/raw/objects.txt")
    lake.external_table(spark, "test.ext", f"{root}/raw/*.parquet")
    assert lake.scan_table(spark, "test.ext").count() == 2
    lake.publish_split(df.where(F.col(S.DIVISION) == "C2"), root, "raw", S.DIVISION)
    assert_same_rows(rows_of(lake.scan_table(spark, "test.ext")), rows_of(df))


def test_split_objects_are_written_from_rows_dealt_out_by_value(spark):
    root = run_folder(spark, "test-split")
    rows = records(spark, ODD_ROWS * 4).repartition(4)
    assert lake.publish_split(rows, root, "raw", S.DIVISION) == ["C1", "C2"]
    assert [sum(f.endswith(".parquet") for f in os.listdir(f"{root}/raw/{name}.parquet")) for name in ("C1", "C2")] == [1, 1]


def test_partitioned_replace_leaves_nothing_stale(spark):
    cfg = jobs.LakeConfig(root=run_folder(spark, "test-partitioned"))
    location = cfg.table_location("test.by_date")
    df = records(spark, ODD_ROWS)
    lake.replace_partitioned_table(df, "test.by_date", location)
    assert lake.partition_counts(spark, "test.by_date").count() == 4
    smaller = df.where(F.col(S.DATE) == "2020-03-01")
    lake.replace_partitioned_table(smaller, "test.by_date", location)
    counts = [tuple(r) for r in lake.partition_counts(spark, "test.by_date").collect()]
    assert counts == [(dt.date(2020, 3, 1), 1)]
    files = [f.split("/")[-2] for f in spark.table("test.by_date").inputFiles()]
    assert set(files) == {"Date=2020-03-01"}
    assert_same_rows(rows_of(lake.scan_table(spark, "test.by_date")), rows_of(smaller))


def test_date_range_reads_only_its_partitions(spark):
    cfg = jobs.LakeConfig(root=run_folder(spark, "test-range"))
    df = records(spark, ODD_ROWS)
    lake.replace_partitioned_table(df, "test.range", cfg.table_location("test.range"))
    out = lake.scan_date_range(spark, "test.range", "2020-03-01", "2020-05-31")
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        out.explain(mode="formatted")
    text = plan.getvalue()
    assert "PartitionFilters: [isnotnull(Date" in text and "2020-03-01" in text
    assert_same_rows(rows_of(out), rows_of(df.where(F.col(S.DATE).between("2020-03-01", "2020-05-31"))))


def test_truncate_and_load_replaces_rows_and_schema(spark):
    root = run_folder(spark, "test-truncate")
    df = records(spark, ODD_ROWS)
    first = lake.publish(df, root, "raw", "first")
    lake.truncate_and_load(spark, first, "test.loaded", f"{root}/warehouse/loaded")
    narrow = df.select(S.DATE, S.HOME_TEAM).where(F.col(S.DIVISION) == "C2")
    second = lake.publish(narrow, root, "raw", "second")
    out = lake.truncate_and_load(spark, second, "test.loaded", f"{root}/warehouse/loaded")
    assert out.columns == [S.DATE, S.HOME_TEAM]
    assert sorted(tuple(r) for r in out.collect()) == sorted(tuple(r) for r in narrow.collect())


def test_failed_load_leaves_the_table_as_it_was(spark):
    location = run_folder(spark, "test-safe") + "/table"
    df = records(spark, ODD_ROWS)
    lake.replace_table(df.where(F.col(S.DIVISION) == "C1"), "test.safe", location)
    before = spark.table("test.safe")
    broken = df.repartitionByRange(5, S.DATE).withColumn(S.TIME, F.when(F.col(S.DATE) > "2020-04-01", F.raise_error(F.lit("disk full"))))
    with pytest.raises(Exception, match="disk full"):
        lake.replace_table(broken, "test.safe", location)
    assert_same_rows(rows_of(spark.table("test.safe")), rows_of(df.where(F.col(S.DIVISION) == "C1")))
    out = lake.replace_table(spark.table("test.safe").unionByName(df), "test.safe", location)  # from the table itself
    assert out.count() == 7 and before.count() == 2


def test_partition_values_keep_their_type(spark):
    df = spark.createDataFrame([("007", 1, None), ("8", 2, "x")], "code string, n long, note string")
    out = lake.replace_table(df, "test.codes", run_folder(spark, "test-codes"), ["code"])
    assert out.dtypes == df.dtypes and sorted(map(tuple, out.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_csv_round_trip_is_exact(spark):
    path = run_folder(spark, "test-csv") + "/m.csv"
    df = records(spark, ODD_ROWS)
    lake.write_csv(df, path)
    back = lake.read_csv(spark, path)
    assert back.schema == df.schema
    got, want = rows_of(back), rows_of(df)
    assert_same_rows(got, want)
    text = "".join(open(p).read() for p in glob.glob(path + "/*.csv"))
    assert "3.0" not in text and ",3," in text


def test_season_table_is_snappy_and_bigint(spark, small):
    out = q.season_stats_snappy_sink(spark, small)
    for f in out.schema:
        if f.name.startswith("Total"):
            assert f.dataType.simpleString() == "bigint"
    files = out.inputFiles()
    meta = pq.ParquetFile(files[0].replace("file://", "")).metadata
    assert meta.row_group(0).column(0).compression == "SNAPPY"


def test_season_job_loads_catalog_table(spark, small):
    cfg = jobs.LakeConfig(root=run_folder(spark, "test-season-job"))
    loaded = jobs.season_job(spark, tables.match_records(spark, small), cfg)
    assert tuple(loaded.columns) == S.SEASON_TABLE_COLUMNS
    assert loaded.count() == spark.table(S.SEASON_TABLE_NAME).count() > 0


@pytest.mark.parametrize("value", [float("nan")])
def test_nan_survives_parquet(spark, value):
    root = run_folder(spark, "test-nan")
    df = records(spark, [("2019-08-10", "C1", "A", "B", 1, value)])
    lake.publish(df, root, "raw", "nan")
    assert math.isnan(lake.read_object(spark, root, "raw", "nan").first().B365HomeTeam)


def test_split_publish_replaces_an_existing_object(spark):
    root = run_folder(spark, "test-split-replace")
    df = records(spark, ODD_ROWS)
    lake.publish_split(df, root, "raw", S.DIVISION)
    lake.publish_split(df.where(F.col(S.DATE) >= "2020-01-01"), root, "raw", S.DIVISION)
    c2 = lake.read_object(spark, root, "raw", "C2")
    assert sorted(r[S.DATE] for r in c2.collect()) == [dt.date(2020, 3, 1), dt.date(2020, 5, 31)]
    assert open(f"{root}/raw/objects.txt").read().split() == ["C1", "C2"]


def test_read_source_by_table_or_format(spark, small):
    path = tables.table_path(small, "competitions")
    by_format = lake.read_source(spark, fmt="parquet", path=path)
    lake.external_table(spark, "test.competitions", path)
    by_table = lake.read_source(spark, table="test.competitions")
    assert sorted(map(tuple, by_format.collect())) == sorted(map(tuple, by_table.collect()))
    with pytest.raises(ValueError):
        lake.read_source(spark)
