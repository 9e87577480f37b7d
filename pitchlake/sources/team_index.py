"""A stored match table in which a team's matches are found without reading the rest.

Every match is stored under each of its teams, sorted by that name.  A row group
then spans few names, so the minimum, maximum and Bloom filter that Parquet
keeps for it tell whether it can hold a chosen team.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake import schema as S

TEAM, FROM_HOME = "_team", "_from_home"


def store_by_team(records: DataFrame, path: str, row_group_bytes: int = 16 << 20) -> None:
    """Write ``records`` to the new folder ``path``, once for each of their teams."""
    sides = F.array(F.struct(F.col(S.HOME_TEAM).alias(TEAM), F.lit(True).alias(FROM_HOME)),
                    F.struct(F.col(S.AWAY_TEAM).alias(TEAM), F.lit(False).alias(FROM_HOME)))
    (records.select("*", F.inline(sides)).where(F.col(TEAM).isNotNull())
     .repartitionByRange(TEAM, S.DATE).sortWithinPartitions(TEAM, S.DATE)
     .write.option("parquet.block.size", row_group_bytes).option(f"parquet.bloom.filter.enabled#{TEAM}", "true").parquet(path))


def matches_of_teams(spark: SparkSession, path: str, teams: Sequence[str]) -> DataFrame:
    """Every stored match row with one of ``teams`` on a side, names taken exactly; a match between two of them comes once."""
    teams = list(teams)
    host_chosen = F.coalesce(F.col(S.HOME_TEAM).isin(teams), F.lit(False))
    return spark.read.parquet(path).where(F.col(TEAM).isin(teams) & (F.col(FROM_HOME) | ~host_chosen)).drop(TEAM, FROM_HOME)


def busiest_teams(records: DataFrame, n: int) -> list[str]:
    """The ``n`` names found on most sides of match rows, ties first by code point."""
    sides = records.select(F.explode(F.array(S.HOME_TEAM, S.AWAY_TEAM)).alias("team")).where("team is not null")
    return [r.team for r in sides.groupBy("team").count().orderBy(F.desc("count"), "team").limit(n).collect()]
