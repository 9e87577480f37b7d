"""What every monthly refresh changed in the season table.

A match row counts from the first refresh after it was loaded.  So the table as
of each refresh is a running total over the rows that came new with each one, and
one scan gives them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlake import schema as S
from pitchlake.operators.seasons import season_aggregates, side_struct

LOGGED = S.SEASON_MEASURES[:5]
PREVIOUS = tuple(total.replace("Total", "Previous") for total in LOGGED)


def season_table_changes(records: DataFrame) -> DataFrame:
    """One row per refresh, Season and Team that is new or has other totals than at the refresh before.

    Refreshes take place on the first of every month and see the rows loaded before
    that day.  NULL differs from any value; a NULL team is a team.
    """
    refresh = F.add_months(F.trunc(F.col(S.LOADED_AT).cast("date"), "month"), 1)
    sides = records.select(refresh.alias("refresh_date"), S.SEASON, F.inline(F.array(side_struct("home", "team"), side_struct("away", "team"))))
    added = sides.groupBy("refresh_date", S.SEASON, "Team").agg(*season_aggregates()[:len(LOGGED)])
    by_refresh = Window.partitionBy(S.SEASON, "Team").orderBy("refresh_date")
    totals = added.select("refresh_date", S.SEASON, "Team", *[F.sum(c).over(by_refresh).alias(c) for c in LOGGED])
    log = totals.select("refresh_date", S.SEASON, "Team", F.when(F.row_number().over(by_refresh) == 1, "new").otherwise("changed").alias("change"),
                        *LOGGED, *[F.lag(c).over(by_refresh).alias(p) for c, p in zip(LOGGED, PREVIOUS)])
    same = F.lit(True)
    for total, previous in zip(LOGGED, PREVIOUS):
        same = same & F.col(total).eqNullSafe(F.col(previous))
    return log.where((F.col("change") == "new") | ~same)
