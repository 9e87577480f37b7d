"""Approximate and sampled aggregates, and simple regressions.

Sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna for
quantiles) are built per partition and merged, so their memory stays fixed
however large a group is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake import schema as S
from pitchlake.functions.columns import recorded, season_year


def distinct_teams_per_season(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct team names and exact row count per season_year.

    Each row yields its two names; the home entry of every row is counted
    for ``rows``, and NULL names are ignored by the sketch.
    """
    sides = records.select(season_year(S.SEASON).alias("season_year"), F.inline(F.array(
        F.struct(F.lit(True).alias("home"), F.col(S.HOME_TEAM).alias("name")),
        F.struct(F.lit(False).alias("home"), F.col(S.AWAY_TEAM).alias("name")))))
    return sides.groupBy("season_year").agg(
        F.approx_count_distinct("name", rsd).alias("teams_estimate"),
        F.count_if("home").alias("rows"),
    )


def goal_quantiles(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per Division: exact counts and approximate median and 90th percentile of goals and shots."""
    goals = F.col(S.HOME_GOALS) + F.col(S.AWAY_GOALS)
    shots = recorded("HomeTeamShots") + recorded("AwayTeamShots")
    m = records.select(S.DIVISION, goals.alias("goals"), shots.alias("shots"))
    q = F.array(F.lit(0.5), F.lit(0.9))
    out = m.groupBy(S.DIVISION).agg(
        F.count("goals").alias("n_goals"),
        F.percentile_approx("goals", q, accuracy).alias("gq"),
        F.count("shots").alias("n_shots"),
        F.percentile_approx("shots", q, accuracy).alias("sq"),
    )
    return out.select(S.DIVISION, "n_goals",
                      F.col("gq")[0].alias("goals_p50"), F.col("gq")[1].alias("goals_p90"),
                      "n_shots",
                      F.col("sq")[0].alias("shots_p50"), F.col("sq")[1].alias("shots_p90"))


def sampled_goal_totals(records: DataFrame, fraction: float = 0.1, seed: int = 20240801) -> DataFrame:
    """Total goals per season_year estimated from a seeded Bernoulli sample of rows."""
    kept = records.select(S.SEASON, S.HOME_GOALS, S.AWAY_GOALS).sample(
        withReplacement=False, fraction=fraction, seed=seed)
    goals = F.coalesce(F.col(S.HOME_GOALS), F.lit(0)) + F.coalesce(F.col(S.AWAY_GOALS), F.lit(0))
    return kept.groupBy(season_year(S.SEASON).alias("season_year")).agg(
        F.count(F.lit(1)).alias("sampled_rows"),
        (F.sum(goals).cast("double") / F.lit(fraction)).alias("goals_estimate"),
    )


def least_squares_line(points: DataFrame, x: str, y: str, by: str) -> DataFrame:
    """Per group: n, intercept and slope of y on x, and the squared correlation.

    Slope, intercept and r2 are NULL when every x is equal; r2 also when
    every y is equal.  Uses moment aggregates, so each group costs O(1) memory.
    """
    out = points.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop(x, y).alias("cxy"),
        F.var_pop(x).alias("vx"),
        F.var_pop(y).alias("vy"),
        F.avg(x).alias("mx"),
        F.avg(y).alias("my"),
    )
    slope = F.when(F.col("vx") > 0, F.col("cxy") / F.col("vx"))
    r2 = F.when((F.col("vx") > 0) & (F.col("vy") > 0),
                F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy")))
    return out.select(by, "n", (F.col("my") - slope * F.col("mx")).alias("intercept"),
                      slope.alias("slope"), r2.alias("r2"))


def goals_on_target_points(played: DataFrame) -> DataFrame:
    """One point per side of a played match with recorded shots on target."""
    sides = played.select(S.DIVISION, F.inline(F.array(
        F.struct(recorded("HomeTeamShotsOnTarget").cast("double").alias("x"),
                 F.col(S.HOME_GOALS).cast("double").alias("y")),
        F.struct(recorded("AwayTeamShotsOnTarget").cast("double").alias("x"),
                 F.col(S.AWAY_GOALS).cast("double").alias("y")))))
    return sides.where(F.col("x").isNotNull())
