"""Golden rows, edge cases, invariants and plan shape of the season roll-up."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from pitchlake import schema as S
from pitchlake.operators import cleaning, seasons
from tests.compare import assert_same_rows

# Six invented matches: a season with no statistics, partly recorded
# statistics, away wins, a team that only plays away, a literal -1, zero
# shots and a match after the season's end date.
GOLDEN = [
    ("1993-08-14", "1993-1994", "Alder", "Birch", 0, 3, "A", None, None, *[None] * 12),
    ("1994-01-08", "1993-1994", "Birch", "Alder", 1, 1, "D", None, None, *[None] * 12),
    ("2019-08-10", "2019-2020", "Alder", "Birch", 2, 0, "H", 1, 0, 14, 6, 5, 2, 7, 3, 9, 12, 1, 3, 0, 1),
    ("2019-12-26", "2019-2020", "Birch", "Alder", 1, 2, "A", 1, 1, 10, 11, 4, 6, 5, 4, 8, 10, 2, 0, 0, 0),
    ("2020-02-01", "2019-2020", "Alder", "Cedar", 0, 0, "D", 0, 0, *[None] * 12),
    ("2020-07-26", "2019-2020", "Birch", "Cedar", 3, 1, "H", 2, 0, -1, 0, 7, 0, 6, 0, 11, 13, 0, 2, 0, 0),
]
GOLDEN_COLUMNS = (S.DATE, S.SEASON, S.HOME_TEAM, S.AWAY_TEAM, S.HOME_GOALS, S.AWAY_GOALS, S.RESULT,
                  S.HT_HOME_GOALS, S.HT_AWAY_GOALS) + S.STAT_COLUMNS

D = dt.date
START_93, END_94 = D(1993, 8, 1), D(1994, 5, 31)
START_19, END_20 = D(2019, 8, 1), D(2020, 5, 31)
EXPECTED_TEAM = [
    ("1993-1994", "Alder", 1, 2, 0, 1, 1, None, None, None, None, None, None, START_93, END_94),
    ("1993-1994", "Birch", 4, 2, 1, 0, 1, None, None, None, None, None, None, START_93, END_94),
    ("2019-2020", "Alder", 4, 3, 2, 0, 1, 25, 11, 11, 19, 1, 0, START_19, END_20),
    ("2019-2020", "Birch", 4, 3, 1, 2, 0, 16, 13, 14, 31, 5, 1, START_19, END_20),
    ("2019-2020", "Cedar", 1, 2, 0, 1, 1, 0, 0, 0, 13, 2, 0, START_19, END_20),
]
# With the home perspective only wins and losses change.
HOME_WINS_LOSSES = {("1993-1994", "Alder"): (0, 1), ("1993-1994", "Birch"): (0, 1),
                    ("2019-2020", "Alder"): (1, 1), ("2019-2020", "Birch"): (2, 1),
                    ("2019-2020", "Cedar"): (1, 0)}


def match_frame(spark, rows, columns=GOLDEN_COLUMNS):
    types = dict(S.RECORD_FIELDS)
    schema = ", ".join(f"`{c}` {types[c].simpleString()}" for c in columns)
    data = [tuple(dt.date.fromisoformat(v) if c == S.DATE and v else v for c, v in zip(columns, r))
            for r in rows]
    return spark.createDataFrame(data, schema)


@pytest.fixture
def golden(spark):
    return match_frame(spark, GOLDEN)


def test_golden_team_perspective(golden):
    out = seasons.season_table(golden).select(*S.SEASON_TABLE_COLUMNS)
    assert_same_rows([tuple(r) for r in out.collect()], EXPECTED_TEAM)


def test_golden_home_perspective(golden):
    out = seasons.season_table(golden, perspective="home").collect()
    got = {(r.Season, r.Team): (r.TotalWins, r.TotalLosses) for r in out}
    assert got == HOME_WINS_LOSSES


def test_two_sided_form_equals_single_pass(golden):
    both = seasons.union_sides(seasons.side_totals(golden, "home"), seasons.side_totals(golden, "away"))
    merged = seasons.merge_side_totals(both)
    single = seasons.season_table(golden).drop(*S.SEASON_BOUNDS)
    assert_same_rows([tuple(r) for r in merged.collect()],
                     [tuple(r) for r in single.select(*merged.columns).collect()])


def test_totals_are_bigint_and_null_when_unrecorded(golden):
    out = seasons.season_table(golden)
    for m in S.SEASON_MEASURES:
        assert out.schema[m].dataType.simpleString() == "bigint"
    row = out.where((F.col("Season") == "1993-1994") & (F.col("Team") == "Alder")).first()
    assert row.TotalTeamShot is None and row.TotalRedCard is None


def test_edge_rows(spark):
    # Invented rows: NULL team, unknown result codes, a repeated match, odd season labels.
    rows = [
        ("2019-08-10", "2019-20", None, "Birch", 1, 0, "H", None, None, -2, 5, *[None] * 10),
        ("2019-08-11", "2019-20", "Alder", "Birch", 2, 2, "h", None, None, *[None] * 12),
        ("2019-08-11", "2019-20", "Alder", "Birch", 2, 2, "h", None, None, *[None] * 12),
        ("2019-08-12", "2019", "Alder", "Birch", None, None, None, None, None, *[None] * 12),
    ]
    out = {(r.Season, r.Team): r for r in seasons.season_table(match_frame(spark, rows)).collect()}
    null_team = out[("2019-20", None)]
    assert null_team.TotalMatch == 0 and null_team.TotalGoals == 1 and null_team.TotalTeamShot == -2
    alder = out[("2019-20", "Alder")]
    assert (alder.TotalMatch, alder.TotalWins, alder.TotalLosses, alder.TotalDraw) == (2, 0, 0, 0)
    assert alder.TotalGoals == 4
    assert (alder.SeasonStartDate, alder.SeasonEndDate) == (D(2019, 8, 1), None)
    bare = out[("2019", "Alder")]
    assert bare.TotalGoals is None and bare.TotalMatch == 1
    assert (bare.SeasonStartDate, bare.SeasonEndDate) == (D(2019, 8, 1), None)


def test_empty_input_keeps_schema(spark):
    empty = match_frame(spark, [])
    out = seasons.season_table(empty)
    assert out.count() == 0
    assert tuple(out.columns) == S.SEASON_TABLE_COLUMNS


def test_invariants_on_odd_rows(spark, odd):
    from pitchlake.sources import tables
    records = tables.match_records(spark, odd)
    out = seasons.season_table(records)
    n = records.count()
    total = out.agg(F.sum("TotalMatch"), F.sum("TotalWins"), F.sum("TotalLosses")).first()
    null_sides = records.select(F.count_if(F.col(S.HOME_TEAM).isNull()) + F.count_if(F.col(S.AWAY_TEAM).isNull())).first()[0]
    assert total[0] == 2 * n - null_sides
    assert total[1] == total[2]
    # The NULL-team group counts outcomes but no matches, so the bound holds for named teams.
    bad = out.where(F.col("Team").isNotNull()
                    & (F.col("TotalWins") + F.col("TotalLosses") + F.col("TotalDraw") > F.col("TotalMatch")))
    assert bad.count() == 0


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_plan_has_one_shuffle_and_no_python(spark, odd):
    from pitchlake.sources import tables
    plan = plan_text(seasons.season_table(tables.match_records(spark, odd)))
    assert plan.count("hashpartitioning(") == 1
    assert "Python" not in plan and "ArrowEval" not in plan
    assert plan.count("ReadSchema:") == 1
    read = plan.split("ReadSchema: struct<")[1].split(">")[0]
    assert "B365HomeTeam" not in read and "LoadedAt" not in read


def test_cleaning_steps(spark):
    rows = [("2019-08-10", "2019-2020", "A", "B", 1, 0, "H", None, 1, None, -1, -3, *[None] * 9)]
    df = match_frame(spark, rows)
    filled = df.transform(cleaning.fill_half_time_goals).first()
    assert (filled.HalfTimeHomeTeamGoals, filled.HalfTimeAwayTeamGoals) == (0, 1)
    sentinel = df.transform(cleaning.fill_stat_sentinel).first()
    assert (sentinel.HomeTeamShots, sentinel.AwayTeamShots, sentinel.HomeTeamShotsOnTarget) == (-1, -1, -3)
    masked = df.transform(cleaning.fill_stat_sentinel).transform(cleaning.mask_stat_sentinel).first()
    assert (masked.HomeTeamShots, masked.AwayTeamShots, masked.HomeTeamShotsOnTarget) == (None, None, -3)
    assert cleaning.drop_time_and_odds(df).columns == df.columns
    renamed = cleaning.rename_columns(spark.createDataFrame([(1.5, 2.5)], "`B365Over2.5Goals` double, x double"))
    assert renamed.columns == ["B365_Over_2_5_Goals", "x"]
    assert cleaning.rename_columns(renamed).columns == renamed.columns
