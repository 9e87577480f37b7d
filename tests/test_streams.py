"""Streams of many small deliveries: right results, at a cost of about the rows delivered."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pitchlake import schema as S
from pitchlake.operators import current, results
from pitchlake.session import run_folder
from pitchlake.sources import tables
from pitchlake.streaming import jobs
from tests.compare import assert_same_rows, spark_rows


@pytest.fixture(scope="module")
def league(spark, small) -> str:
    return tables.competitions(spark, small).where("kind = 'league'").first().comp_code


def delivered(spark, small, league, root, matches):
    """Match rows made up for the test, each (home team, season, home goals) in a file of its own."""
    row = tables.match_records(spark, small).where("HomeTeam is not null and AwayTeam is not null").limit(1).checkpoint()
    for k, (home, season, goals) in enumerate(matches):
        (row.withColumns({S.DIVISION: F.lit(league), S.DATE: F.lit(dt.date(int(season[:4]), 9, 1) if home != "Moved" else dt.date(2019, 9, 1)),
                          S.SEASON: F.lit(season), S.HOME_TEAM: F.lit(home), S.AWAY_TEAM: F.lit("Visitors"), S.HOME_GOALS: F.lit(goals),
                          S.AWAY_GOALS: F.lit(1), S.LOADED_AT: F.lit(dt.datetime(2024, 1, 1 + k)).cast("timestamp_ntz")})
         .select(*S.RECORD_COLUMNS).coalesce(1).write.mode("append").parquet(f"{root}/watch"))
    return spark.read.parquet(f"{root}/watch")


def test_standings_recompute_only_touched_seasons(spark, small, league, monkeypatch):
    seen, standings = [], results.league_standings
    monkeypatch.setattr(results, "league_standings", lambda rows: seen.append(sorted(r[0] for r in rows.select("season_year").distinct().collect())) or standings(rows))
    root, comps = run_folder(spark, "touched-seasons"), tables.competitions(spark, small)
    # "Moved" changes its season after its first delivery; the last delivery is of its old season
    rows = delivered(spark, small, league, root, [("One", "2018-2019", 3), ("Moved", "2019-2020", 2), ("Moved", "2020-2021", 0), ("Two", "2019-2020", 1), ("One", "2018-2019", 0)])
    jobs.run_available(jobs.live_standings(spark, jobs.delivery_stream(spark, f"{root}/watch", 1), comps, f"{root}/matches", f"{root}/standings", f"{root}/checkpoint"))
    assert seen[1] == [2019] and seen[-1] == [2018]
    assert_same_rows(spark_rows(spark.read.parquet(f"{root}/standings")), spark_rows(standings(current.league_only(current.played_matches(rows), comps))))
