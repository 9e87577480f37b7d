"""Betting-market analytics over current matches.

An odds value is usable when it is not NULL, not NaN and above 1.  All
reports are group-by aggregates with partial (map-side) aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake import schema as S
from pitchlake.functions.columns import usable_price

HOME, DRAW, AWAY = "B365HomeTeam", "B365Draw", "B365AwayTeam"
OVER, UNDER = "B365_Over_2_5_Goals", "B365_Under_2_5_Goals"
MARKET_PAIRS = (("MarketMaxHomeTeam", "MarketAvgHomeTeam"),
                ("MarketMaxDraw", "MarketAvgDraw"),
                ("MarketMaxAwayTeam", "MarketAvgAwayTeam"))


def _three_way_usable() -> F.Column:
    return usable_price(HOME) & usable_price(DRAW) & usable_price(AWAY)


def bookmaker_margin(current: DataFrame) -> DataFrame:
    """Overround of the home-draw-away market per Division and season_year."""
    m = current.where(_three_way_usable()).select(
        S.DIVISION, "season_year",
        (1 / F.col(HOME) + 1 / F.col(DRAW) + 1 / F.col(AWAY) - 1).alias("margin"))
    return m.groupBy(S.DIVISION, "season_year").agg(
        F.count(F.lit(1)).alias("matches"),
        F.avg("margin").alias("avg_margin"),
        F.min("margin").alias("min_margin"),
        F.max("margin").alias("max_margin"),
    )


def implied_home(current: DataFrame) -> F.Column:
    inv = 1 / F.col(HOME)
    return inv / (inv + 1 / F.col(DRAW) + 1 / F.col(AWAY))


def calibration(played: DataFrame, bins: int = 10) -> DataFrame:
    """Implied home-win probability against the observed home-win share, in equal bins."""
    m = played.where(_three_way_usable()).select(
        implied_home(played).alias("implied"), F.col("outcome"))
    m = m.withColumn("bin", F.floor(F.col("implied") * bins).cast("int"))
    return m.groupBy("bin").agg(
        F.count(F.lit(1)).alias("matches"),
        F.avg("implied").alias("mean_implied"),
        F.avg(F.when(F.col("outcome") == "H", 1.0).otherwise(0.0)).alias("home_win_share"),
    )


def favourite_win_rate(played: DataFrame) -> DataFrame:
    """How often the outcome with the strictly lowest price happens, per season_year."""
    h, d, a = F.col(HOME), F.col(DRAW), F.col(AWAY)
    fav = (F.when((h < d) & (h < a), "H")
            .when((d < h) & (d < a), "D")
            .when((a < h) & (a < d), "A"))
    m = played.where(_three_way_usable()).select("season_year", fav.alias("fav"), "outcome")
    m = m.where(F.col("fav").isNotNull())
    return m.groupBy("season_year").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("fav") == F.col("outcome")).alias("favourite_wins"),
    ).withColumn("share", F.col("favourite_wins") / F.col("matches"))


def flat_stake_returns(played: DataFrame) -> DataFrame:
    """Profit from one unit on every home win, draw or away win at the listed price."""
    bets = played.select("season_year", "outcome", F.inline(F.array(
        F.struct(F.lit("H").alias("selection"), F.col(HOME).alias("price")),
        F.struct(F.lit("D").alias("selection"), F.col(DRAW).alias("price")),
        F.struct(F.lit("A").alias("selection"), F.col(AWAY).alias("price")))))
    bets = bets.where(usable_price("price"))
    out = bets.groupBy("season_year", "selection").agg(
        F.count(F.lit(1)).alias("bets"),
        F.coalesce(F.sum(F.when(F.col("outcome") == F.col("selection"), F.col("price"))),
                   F.lit(0.0)).alias("returns"),
    )
    return out.withColumns({"profit": F.col("returns") - F.col("bets")}).withColumn(
        "roi", F.col("profit") / F.col("bets"))


def over_under(played: DataFrame) -> DataFrame:
    """Share of matches with three or more goals against the implied over-2.5 probability."""
    inv_o, inv_u = 1 / F.col(OVER), 1 / F.col(UNDER)
    m = played.where(usable_price(OVER) & usable_price(UNDER)).select(
        "season_year",
        (F.col(S.HOME_GOALS) + F.col(S.AWAY_GOALS) >= 3).alias("is_over"),
        (inv_o / (inv_o + inv_u)).alias("implied_over"))
    return m.groupBy("season_year").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if("is_over").alias("overs"),
        F.avg("implied_over").alias("mean_implied_over"),
    ).withColumn("over_share", F.col("overs") / F.col("matches")).select(
        "season_year", "matches", "overs", "over_share", "mean_implied_over")


def best_price_spread(current: DataFrame) -> DataFrame:
    """How far the best market price exceeds the average price, per Division and season_year."""
    prices = current.select(S.DIVISION, "season_year", F.inline(F.array(*[
        F.struct(F.col(mx).alias("best"), F.col(avg).alias("mean")) for mx, avg in MARKET_PAIRS])))
    prices = prices.where(usable_price("best") & usable_price("mean"))
    return prices.withColumn("spread", F.col("best") / F.col("mean") - 1).groupBy(
        S.DIVISION, "season_year").agg(
        F.count(F.lit(1)).alias("prices"),
        F.avg("spread").alias("avg_spread"),
        F.max("spread").alias("max_spread"),
    )
