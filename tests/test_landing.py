"""Landed CSV parsing checked against a plain-Python reading of the same files."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pitchlake import schema as S
from pitchlake.plans import ingest
from pitchlake.plans import queries as q
from pitchlake.plans.jobs import LakeConfig
from pitchlake.session import run_folder
from pitchlake.sources import landing, tables
from tests import brute
from tests.compare import assert_same_rows


@pytest.fixture(scope="module", params=["small", "odd"])
def case(request, spark):
    folder = request.getfixturevalue(request.param)
    return folder, tables.landing_lines(spark, folder), brute.parse(folder)


def test_ingest_matches_plain_parse(spark, case):
    folder, lines, (accepted, quarantined, _, _) = case
    cfg = LakeConfig(root=run_folder(spark, "test-ingest"))
    out = ingest.ingest_landing(spark, lines, cfg)
    assert tuple(out.columns) == landing.OUTPUT_COLUMNS
    assert_same_rows([tuple(r) for r in out.collect()], accepted)
    q = spark.read.parquet(f"{cfg.root}/quarantine/{ingest.LANDING_OBJECT}_lines.parquet")
    assert sorted((r.file_name, r.line_no) for r in q.collect()) == sorted(quarantined)
    rejected = spark.read.parquet(f"{cfg.root}/quarantine/{ingest.LANDING_OBJECT}_files.parquet")
    names = {r.file_name for r in lines.select("file_name").distinct().collect()}
    assert {r.file_name for r in rejected.collect()} == {n for n in names if not n.endswith(".csv")}


def test_cells_match_plain_parse(spark, case):
    folder, lines, (_, _, headers, _) = case
    got = landing.cells(lines).where(F.col("position") == 1).count()
    data_lines = (landing.clean_text(lines).where((F.col("line_no") > 1) & (F.col("text") != "")
                                                 & landing.is_csv_name()).count())
    assert got == data_lines
    sample = landing.cells(lines).where(F.col("column") == S.HOME_TEAM).limit(50).collect()
    for r in sample:
        assert headers[r.file_name][r.position - 1] == S.HOME_TEAM


def test_header_fields_and_drift(spark, case):
    folder, lines, (_, _, headers, _) = case
    rows = landing.header_fields(lines).collect()
    expected = [(f, i + 1, h, S.DOTTED_HEADER_RENAMES.get(h, h)) for f, hs in headers.items()
                for i, h in enumerate(hs)]
    assert sorted(tuple(r) for r in rows) == sorted(expected)
    known = list(S.MATCH_COLUMNS)
    for r in landing.schema_drift(lines).collect():
        renamed = [S.DOTTED_HEADER_RENAMES.get(h, h) for h in headers[r.file_name]]
        assert r.missing_columns == sorted(set(known) - set(renamed))
        assert r.extra_columns == sorted(n for n in renamed if n not in known)
        order = [known.index(n) for n in renamed if n in known]
        assert r.reordered == (order != sorted(order))


def test_manifest_accounts_for_every_line(spark, case):
    folder, lines, (_, _, headers, stats) = case
    out = landing.file_manifest(lines, landing.typed_lines(lines)).collect()
    assert len(out) == len(stats)
    for r in out:
        st = stats[r.file_name]
        assert r.accepted == r.file_name.endswith(".csv")
        assert (r.n_lines, r.blank, r.loaded, r.quarantined) == (st["n_lines"], st["blank"], st["loaded"],
                                                                  st["quarantined"])
        assert r.header_columns == len(headers[r.file_name])
        if r.accepted:
            assert r.loaded + r.quarantined + r.blank == r.n_lines - 1


def _object(out_root, name):
    return pq.read_table(sorted(glob.glob(os.path.join(glob.escape(out_root), ingest.converted_object_name(name), "*.parquet"))),
                         partitioning=None)


def _data_fields(folder, name, width):
    """The fields of a file's data lines, cut or filled up to the header's width."""
    rows = pq.read_table(f"{folder}/landing_lines.parquet", filters=[("file_name", "=", name)]).to_pylist()
    texts = [brute._clean(r["line"], False) for r in rows if r["line_no"] > 1]
    return [tuple((brute._fields(t) + [""] * width)[:width]) for t in texts if t]


def test_convert_writes_one_object_per_file(spark, small):
    lines = tables.landing_lines(spark, small)
    out_root = run_folder(spark, "test-convert")
    report = {r.file_name: r for r in ingest.convert_landing_files(spark, lines, out_root).collect()}
    _, _, headers, stats = brute.parse(small)
    for name, r in report.items():
        if not name.endswith(".csv"):
            assert (r.status, r.rows, r.columns) == ("rejected_name", 0, 0)
            continue
        assert r.status == "converted" and r.columns == len(headers[name])
        table = _object(out_root, name)
        assert table.column_names == sorted(headers[name])
        assert table.num_rows == r.rows == stats[name]["n_lines"] - 1 - stats[name]["blank"]
        written = sorted(tuple(row[c] or "" for c in headers[name]) for row in table.to_pylist())
        assert written == sorted(_data_fields(small, name, len(headers[name])))
    with pytest.raises(ValueError, match="not a CSV file name"):
        ingest.convert_landing_file(spark, lines, "landing/x/y.csv.part", out_root)


def test_convert_keeps_files_apart_and_replaces_them(spark):
    def lines(files):
        rows = [(name, n, text) for name, texts in files.items() for n, text in enumerate(texts, 1)]
        return spark.createDataFrame(rows, "file_name string, line_no int, line string")

    out_root = run_folder(spark, "test-convert-again")
    first = {"a/x.csv": ["p,q", "1,2", "3,4"], "a_x.csv": ["q,p", "5,6"], "a x*~%.csv": ["p,P,p", "7,8,9"], "none.csv": ["p,q"],
             "short.csv": ["p,q", '"a ""b"", c"']}
    report = {r.file_name: (r.status, r.rows, r.columns) for r in ingest.convert_landing_files(spark, lines(first), out_root).collect()}
    assert report == {name: ("converted", len(texts) - 1, texts[0].count(",") + 1) for name, texts in first.items()}
    assert sorted(r["p"] for r in _object(out_root, "a/x.csv").to_pylist()) == ["1", "3"]
    assert _object(out_root, "a_x.csv").to_pylist() == [{"p": "6", "q": "5"}]
    assert _object(out_root, "a x*~%.csv").to_pylist() == [{"P_2": "8", "p": "7", "p_3": "9"}]
    assert _object(out_root, "none.csv").num_rows == 0
    assert _object(out_root, "short.csv").to_pylist() == [{"p": 'a "b", c', "q": None}]

    ingest.convert_landing_files(spark, lines({"a/x.csv": ["r", "0"], "short.csv": ["p"]}), out_root)
    assert _object(out_root, "a/x.csv").to_pylist() == [{"r": "0"}]
    assert _object(out_root, "short.csv").num_rows == 0
    assert _object(out_root, "a_x.csv").to_pylist() == [{"p": "6", "q": "5"}]


def _plain_cells(folder):
    """Every (file, line, position) -> (column, value) of .csv files, read with the csv module."""
    import pandas as pd
    lines = pd.read_parquet(f"{folder}/landing_lines.parquet")
    out = {}
    for name, g in lines.groupby("file_name"):
        if not name.endswith(".csv"):
            continue
        g = g.sort_values("line_no")
        texts = [(int(n), brute._clean(t, int(n) == 1)) for n, t in zip(g["line_no"], g["line"])]
        header = brute._fields(dict(texts).get(1, ""))
        for n, t in texts:
            if n == 1 or t == "":
                continue
            fields = brute._fields(t)
            for i, col in enumerate(header):
                v = fields[i] if i < len(fields) else None
                out[(name, n, i + 1)] = (col, None if v in brute.NULLS else v)
    return out


def test_every_cell_matches_plain_parse(spark, case):
    folder, lines, _ = case
    got = {(r.file_name, r.line_no, r.position): (r.column, r.value) for r in landing.cells(lines).collect()}
    assert got == _plain_cells(folder)


def test_time_stays_text(spark, case):
    folder, lines, (accepted, _, headers, _) = case
    out = q.time_as_text(spark, folder)
    assert out.schema[S.TIME].dataType.simpleString() == "string"
    time_at = 2 + list(S.MATCH_COLUMNS).index(S.TIME)
    expected = [(r[0], r[1], r[time_at]) for r in accepted if S.TIME in headers[r[0]]]
    assert sorted(tuple(r) for r in out.collect()) == sorted(expected, key=lambda r: (r[0], r[1]))


def test_monthly_refresh_is_season_table_of_all_rows(spark, small):
    from pitchlake.operators import seasons
    out = q.monthly_full_refresh(spark, small)
    records = tables.match_records(spark, small).select(*S.MATCH_COLUMNS)
    cfg = LakeConfig(root=run_folder(spark, "test-refresh-ingest"))
    landed = ingest.ingest_landing(spark, tables.landing_lines(spark, small), cfg).select(*S.MATCH_COLUMNS)
    expected = seasons.season_table(records.unionByName(landed)).select(*S.SEASON_TABLE_COLUMNS)
    assert_same_rows([tuple(r) for r in out.collect()], [tuple(r) for r in expected.collect()])
    again = q.monthly_full_refresh(spark, small)
    assert_same_rows([tuple(r) for r in again.collect()], [tuple(r) for r in out.collect()])
