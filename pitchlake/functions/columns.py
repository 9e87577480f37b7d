"""Scalar column expressions shared by the operators.

Everything here returns a ``Column`` built from ``pyspark.sql.functions``,
so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchlake import schema as S

FOUR_DIGITS = "^[0-9]{4}$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def recorded(c: str | Column, sentinel: int = S.NOT_RECORDED) -> Column:
    """Keep a statistic, whole or floating, only when it was recorded: not NULL, not NaN, not the sentinel."""
    c = col(c)
    return F.when(~F.isnan(c) & (c != F.lit(sentinel)), c)


def usable_price(c: str | Column) -> Column:
    """An odds value is usable when it is not NULL, not NaN and above 1."""
    c = col(c)
    return c.isNotNull() & ~F.isnan(c) & (c > F.lit(1.0))


def season_start_part(season: str | Column = S.SEASON) -> Column:
    """Text before the first '-' (the whole label when there is none)."""
    return F.split_part(col(season), F.lit("-"), F.lit(1))


def season_end_part(season: str | Column = S.SEASON) -> Column:
    """Text after the first '-' up to any next '-' ('' when there is none)."""
    return F.split_part(col(season), F.lit("-"), F.lit(2))


def _year_date(part: Column, month: int, day: int) -> Column:
    return F.when(part.rlike(FOUR_DIGITS), F.make_date(part.cast("int"), F.lit(month), F.lit(day)))


def season_start_date(season: str | Column = S.SEASON) -> Column:
    """1 August of the season's first year; NULL unless that part is four digits."""
    return _year_date(season_start_part(season), 8, 1)


def season_end_date(season: str | Column = S.SEASON) -> Column:
    """31 May of the season's second year; NULL unless that part is four digits."""
    return _year_date(season_end_part(season), 5, 31)


def season_year(season: str | Column = S.SEASON) -> Column:
    """Leading four digits of a season label as an int, else NULL."""
    s = col(season)
    return F.when(s.rlike("^[0-9]{4}"), F.substring(s, 1, 4).cast("int"))


def is_regular_season(season: str | Column = S.SEASON) -> Column:
    """True for 'a-b' with four-digit years and b = a + 1."""
    s = col(season)
    ok = s.rlike("^[0-9]{4}-[0-9]{4}$")
    return F.coalesce(
        ok & (F.substring(s, 6, 4).cast("int") == F.substring(s, 1, 4).cast("int") + 1),
        F.lit(False),
    )


def score_outcome(home_goals: str | Column, away_goals: str | Column) -> Column:
    """'H', 'A' or 'D' from a score; NULL when either side is NULL."""
    h, a = col(home_goals), col(away_goals)
    return (
        F.when(h.isNull() | a.isNull(), F.lit(None).cast("string"))
        .when(h > a, "H")
        .when(h < a, "A")
        .otherwise("D")
    )


def points(goals_for: str | Column, goals_against: str | Column) -> Column:
    """League points of one side: 3 for a win, 1 for a draw, 0 for a loss."""
    gf, ga = col(goals_for), col(goals_against)
    return F.when(gf > ga, 3).when(gf == ga, 1).otherwise(0)


def flag(cond: Column) -> Column:
    """1 when the condition holds, 0 when it fails or is NULL."""
    return F.when(cond, 1).otherwise(0)


def week_start(date: str | Column) -> Column:
    """The Monday on or before a date."""
    d = col(date)
    # dayofweek: Sunday = 1 ... Saturday = 7, so Monday is 2.
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)
