"""Matches of chosen teams, found in a table stored by team."""

from __future__ import annotations

from pyspark.sql import functions as F

from pitchlake import schema as S
from pitchlake.session import run_folder
from pitchlake.sources import tables, team_index


def test_every_team_is_found_without_a_full_read(spark, small):
    path, records = run_folder(spark, "test-by-team"), tables.match_records(spark, small)
    team_index.store_by_team(records, path, row_group_bytes=20_000)
    stored = spark.read.parquet(path).count()
    for teams in (team_index.busiest_teams(records, 1), team_index.busiest_teams(records, 3), ["nobody"]):
        found = team_index.matches_of_teams(spark, path, teams)
        expected = records.where(F.col(S.HOME_TEAM).isin(teams) | F.col(S.AWAY_TEAM).isin(teams))
        assert found.count() == expected.count() and found.exceptAll(expected).isEmpty()
        execution = found._jdf.queryExecution().executedPlan()
        execution.executeCollect()
        scan = execution.collectLeaves().head()
        assert scan.metrics().apply("numOutputRows").value() < stored / 4
