"""Current matches: the latest delivery of each match, and per-team views of them.

A match is identified by (Division, Date, HomeTeam, AwayTeam); a later
delivery (greater LoadedAt) replaces earlier ones.  Few deliveries share a match,
so rows are dealt out by match first and the latest one is then picked in each
shuffled partition.  Picking in the input splits too would sort each of them as
a whole, which takes far more memory and hardly reduces the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlake import schema as S
from pitchlake.functions.columns import points, score_outcome, season_year
from pitchlake.operators.joins import broadcast_if_small


def latest_per_key(df: DataFrame, key: Sequence[str] = S.MATCH_KEY, order: str = S.LOADED_AT,
                   columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order`` value (NULL keys group together).

    ``columns`` limits the carried columns (key and order column are always
    kept), which keeps the shuffle narrow when a report needs only a few.
    """
    cols = list(columns) if columns is not None else list(df.columns)
    rest = [c for c in cols if c not in key and c != order]
    value = F.struct(F.col(order).alias(order), *[F.col(f"`{c}`").alias(c) for c in rest])
    wanted = [c for c in df.columns if c in set(cols) | set(key) | {order}]
    picked = df.select(*[F.col(f"`{c}`") for c in wanted]).repartition(*key).groupBy(*key).agg(F.max_by(value, order).alias("_row"))
    return picked.select(*[(F.col(c) if c in key else F.col(f"_row.`{c}`")).alias(c) for c in wanted])


def current_matches(records: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Latest delivery of each match whose two team names are present."""
    named = records.where(F.col(S.HOME_TEAM).isNotNull() & F.col(S.AWAY_TEAM).isNotNull())
    return latest_per_key(named, S.MATCH_KEY, S.LOADED_AT, columns)


def played_matches(records: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Current matches with both full-time goals, plus ``season_year`` and ``outcome``.

    ``columns`` lists extra match columns to carry beyond the key, Season and
    the full-time goals.
    """
    base = [*S.MATCH_KEY, S.SEASON, S.HOME_GOALS, S.AWAY_GOALS, *columns]
    cur = current_matches(records, list(dict.fromkeys(base)))
    return (cur.where(F.col(S.HOME_GOALS).isNotNull() & F.col(S.AWAY_GOALS).isNotNull())
               .withColumns({"season_year": season_year(S.SEASON),
                             "outcome": score_outcome(S.HOME_GOALS, S.AWAY_GOALS)}))


def league_only(matches: DataFrame, competitions: DataFrame, kind: str = "league") -> DataFrame:
    """Keep matches of competitions of one kind.

    The competition register holds one row per competition; it is broadcast
    after a row-count check, so the matches are not shuffled for the join.
    """
    codes = competitions.where(F.col("kind") == kind).select(F.col("comp_code").alias(S.DIVISION))
    return matches.join(broadcast_if_small(codes), S.DIVISION, "left_semi")


def team_match_rows(matches: DataFrame, keep: Sequence[str] = (S.DIVISION, S.DATE, "season_year")
                    ) -> DataFrame:
    """Two rows per played match, one per team, with goals for and against and points."""
    def side(name: str, team: str, opp: str, gf: str, ga: str):
        return F.struct(
            F.lit(name).alias("side"),
            F.col(team).alias("Team"),
            F.col(opp).alias("Opponent"),
            F.col(gf).alias("goals_for"),
            F.col(ga).alias("goals_against"),
            points(gf, ga).alias("points"),
        )
    sides = F.array(side("home", S.HOME_TEAM, S.AWAY_TEAM, S.HOME_GOALS, S.AWAY_GOALS),
                    side("away", S.AWAY_TEAM, S.HOME_TEAM, S.AWAY_GOALS, S.HOME_GOALS))
    return matches.select(*keep, F.inline(sides))


def match_versions(records: DataFrame) -> DataFrame:
    """Every delivered version of each match, with the load times between which it was valid.

    A delivery starts a version if any match column differs from the delivery
    just before it (NULL equals NULL, NaN equals NaN).  ``valid_to`` is NULL
    for the latest version.  Copies loaded at one time are one delivery and
    are dropped first, so a window holds only a match's distinct deliveries.
    Rows are dealt out by match once, which serves both steps.
    """
    key = list(S.MATCH_KEY)
    compared = F.struct(*[F.col(c) for c in S.MATCH_COLUMNS if c not in key])
    deliveries = records.select(S.DIVISION, *S.MATCH_COLUMNS, S.LOADED_AT).repartition(*key).dropDuplicates([*key, S.LOADED_AT])
    in_order = Window.partitionBy(*key).orderBy(S.LOADED_AT)
    starts = (deliveries.withColumn("_before", F.lag(compared).over(in_order))
              .where(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(compared)))
    return starts.select(
        S.DIVISION, *S.MATCH_COLUMNS,
        F.row_number().over(in_order).alias("version"),
        F.col(S.LOADED_AT).alias("valid_from"),
        F.lead(S.LOADED_AT).over(in_order).alias("valid_to"))
