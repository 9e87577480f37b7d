"""The clean match table: one row per real match, whatever spelling its teams were delivered with."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake import schema as S
from pitchlake.functions.columns import recorded, score_outcome, season_year
from pitchlake.operators.current import league_only
from pitchlake.operators.joins import broadcast_if_small

WHITE_SPACE = " \t\n\x0b\x0c\r"


def trimmed(name: Column) -> Column:
    return F.btrim(name, F.lit(WHITE_SPACE))


def team_key(name: Column) -> Column:
    """What spellings of one team have in common: all but letter case and surrounding white space."""
    return F.lower(trimmed(name))


def has_both_teams() -> Column:
    """Whether a match row names two teams; a blank name is none."""
    return F.coalesce((trimmed(F.col(S.HOME_TEAM)) != "") & (trimmed(F.col(S.AWAY_TEAM)) != ""), F.lit(False))


def team_spellings(records: DataFrame) -> DataFrame:
    """(key, spelling): the trimmed spelling of each team found on most sides of match rows, ties first by code point."""
    sides = records.select(F.explode(F.array(S.HOME_TEAM, S.AWAY_TEAM)).alias("name")).where("name is not null")
    counts = sides.groupBy(trimmed(F.col("name")).alias("spelling")).agg(F.count("*").alias("sides"))
    return counts.groupBy(F.lower("spelling").alias("key")).agg(F.min_by("spelling", F.struct(-F.col("sides"), "spelling")).alias("spelling"))


def curated_matches(records: DataFrame, columns: Sequence[str] = S.RECORD_COLUMNS) -> DataFrame:
    """One row per Division, Date and unified team names: the latest delivery, with its values cleaned.

    Of rows loaded at one time the first by stored team names counts.  Rows without
    two team names are left out (see ``has_both_teams``).  The season becomes ``Y-Z``
    with Z = Y + 1, the result what the goals say; statistics and odds that were not
    recorded are NULL.  Spellings are unified before the latest delivery is
    picked, so a correction of a name replaces the earlier row.  ``columns`` are those
    returned; fewer of them keep the shuffle narrow.
    """
    names = broadcast_if_small(team_spellings(records).checkpoint())
    named = records.where(has_both_teams())
    for side, team in (("home", S.HOME_TEAM), ("away", S.AWAY_TEAM)):
        named = named.join(names.select(F.col("key").alias(f"{side}_key"), F.col("spelling").alias(side)),
                           team_key(F.col(team)) == F.col(f"{side}_key")).drop(f"{side}_key")
    order = F.struct(-F.unix_micros(F.col(S.LOADED_AT).cast("timestamp")), S.HOME_TEAM, S.AWAY_TEAM)
    needed = {*columns, *((S.HOME_GOALS, S.AWAY_GOALS) if S.RESULT in columns else ()), S.SEASON} - {*S.MATCH_KEY, S.RESULT}
    # Few rows share a match: dealt out by match first, they are sorted in shuffled partitions, not also in whole input splits.
    match = (S.DIVISION, S.DATE, "home", "away")
    picked = named.repartition(*match).groupBy(*match).agg(F.min_by(F.struct(*[c for c in S.RECORD_COLUMNS if c in needed]), order).alias("row"))
    rows = picked.select(S.DIVISION, S.DATE, "home", "away", "row.*")
    year = season_year(S.SEASON)
    cleaned = {S.HOME_TEAM: F.col("home"), S.AWAY_TEAM: F.col("away"),
               S.SEASON: F.concat(F.lpad(year.cast("string"), 4, "0"), F.lit("-"), F.lpad((year + 1).cast("string"), 4, "0")),
               S.RESULT: score_outcome(S.HOME_GOALS, S.AWAY_GOALS),
               **{c: recorded(c) for c in S.STAT_COLUMNS}, **{c: F.nanvl(c, F.lit(None).cast("double")) for c in S.ODDS_COLUMNS}}
    return rows.select(*[cleaned.get(c, F.col(c)).alias(c) for c in columns])


def fixture_gaps(matches: DataFrame, competitions: DataFrame) -> DataFrame:
    """Fixtures of each league season without a result, or with more than one.

    ``matches`` are curated.  Every team of a league season should host every other
    exactly once.  ``matches`` and ``played`` count the rows found for a fixture.
    """
    league = league_only(matches.where(F.col(S.SEASON).isNotNull()), competitions)
    season = [S.DIVISION, S.SEASON]
    found = league.groupBy(*season, S.HOME_TEAM, S.AWAY_TEAM).agg(
        F.count("*").alias("matches"), F.count_if(F.col(S.HOME_GOALS).isNotNull() & F.col(S.AWAY_GOALS).isNotNull()).alias("played"))
    found = found.checkpoint()
    teams = found.select(*season, F.explode(F.array(S.HOME_TEAM, S.AWAY_TEAM)).alias("team")).distinct()
    expected = (teams.withColumnRenamed("team", S.HOME_TEAM).join(teams.withColumnRenamed("team", S.AWAY_TEAM), season)
                .where(F.col(S.HOME_TEAM) != F.col(S.AWAY_TEAM)))
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("matches", "played")]
    return (expected.join(found, [*season, S.HOME_TEAM, S.AWAY_TEAM], "left")
            .select(*season, S.HOME_TEAM, S.AWAY_TEAM, *counts).where("played <> 1"))
