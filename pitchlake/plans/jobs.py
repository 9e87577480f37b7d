"""End-to-end batch jobs: season table, warehouse load and the monthly refresh.

Each job reads at its edges and writes through ``pitchlake.sources.lake``;
the middle is one lazy plan.  ``LakeConfig`` carries the one configuration
all jobs share, so the refresh runs them in order under the same settings.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pitchlake import schema as S
from pitchlake.operators.seasons import season_table
from pitchlake.sources import lake


@dataclass(frozen=True)
class LakeConfig:
    """Where the lake lives and what its tables are called."""

    root: str
    raw_zone: str = "raw"
    transformed_zone: str = "transformed"
    quarantine_zone: str = "quarantine"
    external_table: str = "lake.match_records_external"
    partitioned_table: str = "lake.match_records_by_date"
    season_table: str = S.SEASON_TABLE_NAME
    partition_by: tuple[str, ...] = (S.DATE,)
    perspective: str = "team"

    def table_location(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/warehouse/{name.replace('.', '/')}"


def publish_season_table(spark: SparkSession, season: DataFrame, cfg: LakeConfig) -> DataFrame:
    """Write the season table as Snappy Parquet to the transformed zone, then load it.

    The load replaces the rows and the schema of the season catalog table;
    the result is that table read back.
    """
    path = lake.publish(season.select(*S.SEASON_TABLE_COLUMNS), cfg.root, cfg.transformed_zone,
                        S.SEASON_TABLE_NAME, compression="snappy")
    return lake.truncate_and_load(spark, path, cfg.season_table, cfg.table_location(cfg.season_table))


def season_job(spark: SparkSession, matches: DataFrame, cfg: LakeConfig) -> DataFrame:
    """Roll match rows up to the season table, publish it and load it into the catalog."""
    season = season_table(matches, perspective=cfg.perspective)
    return publish_season_table(spark, season, cfg)


def season_job_from_table(spark: SparkSession, table: str, cfg: LakeConfig) -> DataFrame:
    """The season job over a warehouse table, read by its catalog name.

    Statistics may be stored as doubles with NaN for what was not recorded.
    Only the columns that the season table needs are read.
    """
    return season_job(spark, lake.scan_table(spark, table), cfg)
