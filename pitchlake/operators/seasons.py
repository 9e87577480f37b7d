"""The season roll-up: two-sided match rows to one row per season and team.

The single-pass form expands each match into its two sides with
``inline(array(home, away))`` -- a narrow, codegen-friendly projection -- and
aggregates once.  Every measure is a sum or a count, so Spark's partial
aggregation combines map-side before the one shuffle on (Season, Team), and a
team holding a large share of rows costs no more than any other key.

Outcomes have two readings (``perspective``):

* ``"team"`` (default): 'H' is a home win and an away loss, 'A' the reverse.
* ``"home"``: 'H' is a win and 'A' a loss for both sides, the older count,
  kept so tables built that way can be reproduced and compared.

A statistic is summed only when recorded (not NULL, not the -1 sentinel); a
total with nothing recorded stays NULL, never 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake import schema as S
from pitchlake.functions.columns import flag, recorded, season_end_date, season_start_date

PERSPECTIVES = ("team", "home")

SIDE_STATS = ("shots", "shots_on_target", "corners", "fouls", "yellow_cards", "red_cards")
STAT_TOTAL_OF_SIDE = dict(zip(SIDE_STATS, S.SEASON_MEASURES[5:]))


def _check_perspective(perspective: str) -> None:
    if perspective not in PERSPECTIVES:
        raise ValueError(f"perspective must be one of {PERSPECTIVES}, got {perspective!r}")


def _side_codes(side: str, perspective: str) -> tuple[str, str]:
    """Result codes that mean a win and a loss for one side."""
    _check_perspective(perspective)
    if side == "home" or perspective == "home":
        return "H", "A"
    return "A", "H"


def outcome_flags(df: DataFrame, result: str = S.RESULT) -> DataFrame:
    """Add is_h, is_a, is_d: 1 when the result equals the code exactly, else 0."""
    r = F.col(result)
    return df.withColumns({"is_h": flag(r == "H"), "is_a": flag(r == "A"), "is_d": flag(r == "D")})


def side_struct(side: str, perspective: str) -> Column:
    """One side of a match as a struct: side, Team, goals, outcome flags and masked statistics."""
    prefix = "Home" if side == "home" else "Away"
    team = S.HOME_TEAM if side == "home" else S.AWAY_TEAM
    goals = S.HOME_GOALS if side == "home" else S.AWAY_GOALS
    win, loss = _side_codes(side, perspective)
    r = F.col(S.RESULT)
    fields = [
        F.lit(side).alias("side"),
        F.col(team).alias("Team"),
        F.col(goals).alias("goals"),
        flag(r == win).alias("win"),
        flag(r == loss).alias("loss"),
        flag(r == "D").alias("draw"),
    ]
    fields += [recorded(f"{prefix}Team{stem}").cast("int").alias(name)
               for stem, name in zip(S.STAT_STEMS, SIDE_STATS)]
    return F.struct(*fields)


def team_side_rows(df: DataFrame, keep: Sequence[str] = (S.DIVISION, S.DATE, S.SEASON, S.LOADED_AT),
                   perspective: str = "team") -> DataFrame:
    """Two rows per match row, one per side, with one Team column and side-relative measures.

    Statistics are masked (NULL and the sentinel become NULL).  ``keep`` names
    the match columns copied onto both rows.
    """
    sides = F.array(side_struct("home", perspective), side_struct("away", perspective))
    return df.select(*keep, F.inline(sides))


def season_aggregates() -> list[Column]:
    """The eleven season measures over side rows."""
    aggs = [
        F.sum("goals").alias("TotalGoals"),
        F.count("Team").alias("TotalMatch"),
        F.count_if(F.col("win") == 1).alias("TotalWins"),
        F.count_if(F.col("loss") == 1).alias("TotalLosses"),
        F.count_if(F.col("draw") == 1).alias("TotalDraw"),
    ]
    aggs += [F.sum(s).alias(total) for s, total in STAT_TOTAL_OF_SIDE.items()]
    return aggs


def side_totals(df: DataFrame, side: str, perspective: str = "team",
                by: Sequence[str] = (S.SEASON,)) -> DataFrame:
    """Totals of one side per season and team (``side`` is 'home' or 'away')."""
    rows = df.select(*by, F.inline(F.array(side_struct(side, perspective))))
    return rows.groupBy(*by, "Team").agg(*season_aggregates())


def merge_side_totals(totals: DataFrame, by: Sequence[str] = (S.SEASON,)) -> DataFrame:
    """Sum partial totals (e.g. the union of home and away totals) per key and team.

    A measure is NULL only when NULL on every merged row.
    """
    return totals.groupBy(*by, "Team").agg(*[F.sum(m).alias(m) for m in S.SEASON_MEASURES])


def union_sides(home: DataFrame, away: DataFrame) -> DataFrame:
    """Union all of home and away totals by column name; duplicates are kept."""
    return home.unionByName(away)


def with_season_bounds(df: DataFrame, season: str = S.SEASON) -> DataFrame:
    """Add SeasonStartDate (1 Aug) and SeasonEndDate (31 May) from the season label."""
    return df.withColumns({
        "SeasonStartDate": season_start_date(season),
        "SeasonEndDate": season_end_date(season),
    })


def season_bounds(df: DataFrame, season: str = S.SEASON) -> DataFrame:
    """One row per distinct season label with its fixed start and end dates."""
    return df.select(season).distinct().transform(with_season_bounds, season)


def season_table(df: DataFrame, perspective: str = "team",
                 by: Sequence[str] = (S.SEASON,)) -> DataFrame:
    """One row per ``by`` key and team with the eleven measures and the season bounds.

    ``by`` must end with the season column; pass ``(Division, Season)`` for a
    per-competition table.
    """
    sides = df.select(*by, F.inline(F.array(side_struct("home", perspective),
                                            side_struct("away", perspective))))
    totals = sides.groupBy(*by, "Team").agg(*season_aggregates())
    return totals.transform(with_season_bounds, by[-1])
