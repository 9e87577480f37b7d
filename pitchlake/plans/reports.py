"""Dashboard views over the season table.

Each takes the season table (one row per season and team) and returns a
small aggregate.  NULL totals mean "nothing recorded" and stay NULL; ratios
are computed from sums over the rows where both operands were recorded and
are NULL when the denominator is 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def outcome_overview(stats: DataFrame, by: Sequence[str] = ("Team",)) -> DataFrame:
    """Season rows, matches, wins, losses and draws per team across seasons."""
    return stats.groupBy(*by).agg(
        F.count(F.lit(1)).alias("seasons"),
        F.sum("TotalMatch").alias("matches"),
        F.sum("TotalWins").alias("wins"),
        F.sum("TotalLosses").alias("losses"),
        F.sum("TotalDraw").alias("draws"),
    )


def _ratios() -> tuple[Column, Column]:
    """Shooting accuracy and goal conversion, from sums over the rows where both operands were recorded."""
    shots, on_target, goals = F.col("TotalTeamShot"), F.col("TotalShotOnTarget"), F.col("TotalGoals")
    acc_rows = shots.isNotNull() & on_target.isNotNull()
    conv_rows = shots.isNotNull() & goals.isNotNull()
    return (F.try_divide(F.sum(F.when(acc_rows, on_target)).cast("double"),
                         F.sum(F.when(acc_rows, shots)).cast("double")).alias("accuracy"),
            F.try_divide(F.sum(F.when(conv_rows, goals)).cast("double"),
                         F.sum(F.when(conv_rows, shots)).cast("double")).alias("conversion"))


def shooting(stats: DataFrame, by: Sequence[str] = ("Team",)) -> DataFrame:
    """Goals, shots and shots on target with shooting accuracy and goal conversion."""
    return stats.groupBy(*by).agg(
        F.sum("TotalGoals").alias("goals"),
        F.sum("TotalTeamShot").alias("shots"),
        F.sum("TotalShotOnTarget").alias("shots_on_target"),
        *_ratios(),
    )


# The level of a row by whether its Season and its Team are summed up (1) or not (0).
LEVELS = {0b00: "team_season", 0b10: "team", 0b01: "season", 0b11: "all"}


def totals_by_level(stats: DataFrame) -> DataFrame:
    """All dashboard totals per team and season, per team, per season and overall, in one pass.

    ``level`` tells a summed-up NULL from a NULL team, which is a team of its own.
    """
    season, team = F.col("Season"), F.col("Team")
    level = F.element_at(F.create_map(*[F.lit(x) for pair in LEVELS.items() for x in pair]), F.grouping_id().cast("int"))
    accuracy, conversion = _ratios()
    totals = {"matches": "TotalMatch", "wins": "TotalWins", "losses": "TotalLosses", "draws": "TotalDraw", "goals": "TotalGoals",
              "shots": "TotalTeamShot", "shots_on_target": "TotalShotOnTarget"}
    cards = {"fouls": "TotalFouls", "yellow_cards": "TotalYellowCard", "red_cards": "TotalRedCard"}
    grouped = stats.groupingSets([[season, team], [team], [season], []], season, team)
    return grouped.agg(level.alias("level"), *[F.sum(c).alias(name) for name, c in totals.items()], accuracy, conversion,
                       *[F.sum(c).alias(name) for name, c in cards.items()]).select(
        "level", "Season", "Team", *totals, "accuracy", "conversion", *cards)


def discipline(stats: DataFrame) -> DataFrame:
    """Fouls, yellow cards and red cards per team and season; NULL stays NULL."""
    return stats.select(
        "Team", "Season",
        F.col("TotalFouls").alias("fouls"),
        F.col("TotalYellowCard").alias("yellow_cards"),
        F.col("TotalRedCard").alias("red_cards"),
    )


def select_seasons_teams(stats: DataFrame, seasons: Sequence[str] | None = None,
                         teams: Sequence[str] | None = None) -> DataFrame:
    """Rows of the chosen seasons and teams (exact match); an empty choice means all.

    A season filter reaches the Parquet scan of a stored season table.
    """
    out = stats
    if seasons:
        out = out.where(F.col("Season").isin(list(seasons)))
    if teams:
        out = out.where(F.col("Team").isin(list(teams)))
    return out


def discipline_per_match(sides: DataFrame) -> DataFrame:
    """Fouls, yellow and red cards per recorded match, per team and season label.

    ``sides`` are team side rows (masked statistics).  Each rate divides a
    total by the matches where that statistic was recorded, so seasons with
    gaps in recording compare fairly; a rate is NULL when nothing was recorded.
    """
    return sides.groupBy("Team", "Season").agg(
        F.count("fouls").alias("fouls_recorded"),
        F.avg("fouls").alias("fouls_per_match"),
        F.count("yellow_cards").alias("yellow_recorded"),
        F.avg("yellow_cards").alias("yellow_cards_per_match"),
        F.count("red_cards").alias("red_recorded"),
        F.avg("red_cards").alias("red_cards_per_match"),
    )
