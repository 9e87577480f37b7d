"""The curated table on a few made-up deliveries of one match."""

from __future__ import annotations

import datetime as dt

from pitchlake import schema as S
from pitchlake.operators.curation import curated_matches
from tests.compare import before_and_between_shuffles


def test_a_corrected_spelling_replaces_the_earlier_delivery(spark):
    def row(home, away, loaded, goals):
        values = {S.DATE: dt.date(2019, 8, 10), S.SEASON: "2019-20", S.DIVISION: "C1", S.HOME_TEAM: home, S.AWAY_TEAM: away, S.HOME_GOALS: goals,
                  S.AWAY_GOALS: 1, S.RESULT: "h", "HomeTeamShots": -1, "B365Draw": float("nan"), S.LOADED_AT: dt.datetime(2020, 1, loaded)}
        return tuple(values.get(c) for c in S.RECORD_COLUMNS)

    rows = [row("ALDER ", "Birch", 1, 0), row("Alder", "\tbirch", 2, 1), row("Alder", "Birch", 1, 5), row(None, "Birch", 3, 9), row(" ", "Birch", 3, 9)]
    (found,) = curated_matches(spark.createDataFrame(rows, S.RECORD_SCHEMA)).collect()
    assert (found.HomeTeam, found.AwayTeam, found.Season, found.FullTimeHomeTeamGoals, found.FullTimeResult) == ("Alder", "Birch", "2019-2020", 1, "D")
    assert found.HomeTeamShots is None and found.B365Draw is None and found.LoadedAt == dt.datetime(2020, 1, 2)


def test_curated_rows_are_picked_without_sorting_input_splits(spark):
    parts = before_and_between_shuffles(curated_matches(spark.createDataFrame([], S.RECORD_SCHEMA).repartition(2)))
    assert "Sort" in parts[0] and "Sort" not in parts[1]


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_only_wanted_columns_are_carried(spark):
    records = spark.createDataFrame([], S.RECORD_SCHEMA)
    wanted = (*S.MATCH_KEY, S.SEASON, S.HOME_GOALS)
    narrow = curated_matches(records, wanted)
    assert narrow.columns == list(wanted)
    (picked,) = [line for line in _plan(narrow).splitlines() if "min_by" in line]
    assert "B365Draw" not in picked and S.HOME_GOALS in picked
