"""Results analytics over current, played matches.

Inputs are frames from ``pitchlake.operators.current.played_matches``: one
row per current match with both full-time goals, ``season_year`` and the
score ``outcome``.  Per-team orderings (form, rest days, runs) use windows
partitioned by team or by team and season; a team plays at most once a day,
so such a partition is bounded by the calendar, not by the size of the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlake import schema as S
from pitchlake.functions.columns import score_outcome
from pitchlake.operators.current import team_match_rows
from pitchlake.operators.joins import broadcast_if_small

TABLE = (S.DIVISION, "season_year")


def league_standings(matches: DataFrame) -> DataFrame:
    """League table per Division and season_year with a unique position per team.

    Ranked by points, goal difference and goals for (all descending), then
    by team name in code-point order.
    """
    rows = team_match_rows(matches, keep=TABLE)
    table = rows.groupBy(*TABLE, "Team").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(F.col("points") == 3).alias("won"),
        F.count_if(F.col("points") == 1).alias("drawn"),
        F.count_if(F.col("points") == 0).alias("lost"),
        F.sum("goals_for").cast("bigint").alias("goals_for"),
        F.sum("goals_against").cast("bigint").alias("goals_against"),
    )
    table = table.withColumns({
        "goal_diff": F.col("goals_for") - F.col("goals_against"),
        "points": F.col("won") * 3 + F.col("drawn"),
    })
    order = Window.partitionBy(*TABLE).orderBy(
        F.desc("points"), F.desc("goal_diff"), F.desc("goals_for"), F.asc("Team"))
    return table.withColumn("position", F.row_number().over(order).cast("int")).select(
        S.DIVISION, "season_year", "Team", "played", "won", "drawn", "lost",
        "goals_for", "goals_against", "goal_diff", "points", "position")


def head_to_head(matches: DataFrame) -> DataFrame:
    """All-time record of every unordered pair of teams that met.

    team_a is the smaller name in code-point order.  The pair key is computed
    per match, so the aggregation combines map-side before the shuffle.
    """
    home, away = F.col(S.HOME_TEAM), F.col(S.AWAY_TEAM)
    hg, ag = F.col(S.HOME_GOALS), F.col(S.AWAY_GOALS)
    home_is_a = home <= away
    a_goals = F.when(home_is_a, hg).otherwise(ag)
    b_goals = F.when(home_is_a, ag).otherwise(hg)
    pairs = matches.select(
        F.least(home, away).alias("team_a"), F.greatest(home, away).alias("team_b"),
        a_goals.alias("a_goals"), b_goals.alias("b_goals"), F.col(S.DATE))
    return pairs.groupBy("team_a", "team_b").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("a_goals") > F.col("b_goals")).alias("a_wins"),
        F.count_if(F.col("a_goals") < F.col("b_goals")).alias("b_wins"),
        F.count_if(F.col("a_goals") == F.col("b_goals")).alias("draws"),
        F.sum("a_goals").cast("bigint").alias("a_goals"),
        F.sum("b_goals").cast("bigint").alias("b_goals"),
        F.max(S.DATE).alias("last_date"),
    )


def recent_form(matches: DataFrame, window: int = 5) -> DataFrame:
    """Points of each team from its previous ``window`` played matches, any competition."""
    rows = team_match_rows(matches, keep=(S.DIVISION, S.DATE))
    prev = Window.partitionBy("Team").orderBy(S.DATE).rowsBetween(-window, -1)
    return rows.select(
        S.DIVISION, S.DATE, "Team", "side",
        F.count(F.lit(1)).over(prev).cast("int").alias("form_matches"),
        F.coalesce(F.sum("points").over(prev), F.lit(0)).cast("int").alias("form_points"),
    )


def cumulative_points(matches: DataFrame) -> DataFrame:
    """Running points and matches of each team through each league season."""
    rows = team_match_rows(matches, keep=(S.DIVISION, "season_year", S.DATE))
    upto = (Window.partitionBy(S.DIVISION, "season_year", "Team").orderBy(S.DATE)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return rows.select(
        S.DIVISION, "season_year", "Team", S.DATE,
        F.col("points").cast("int").alias("points"),
        F.count(F.lit(1)).over(upto).alias("matches_played"),
        F.sum("points").over(upto).cast("bigint").alias("cumulative_points"),
    )


def home_advantage(matches: DataFrame) -> DataFrame:
    """Share of home wins and mean goals per side per Division and season_year."""
    o = F.col("outcome")
    return matches.groupBy(*TABLE).agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(o == "H").alias("home_wins"),
        F.count_if(o == "D").alias("draws"),
        F.count_if(o == "A").alias("away_wins"),
        (F.count_if(o == "H") / F.count(F.lit(1))).alias("home_win_rate"),
        F.avg(S.HOME_GOALS).alias("avg_home_goals"),
        F.avg(S.AWAY_GOALS).alias("avg_away_goals"),
    )


def scoreline_frequency(matches: DataFrame) -> DataFrame:
    """Matches per full-time score and their share of all played matches.

    The share divides by a total taken over the aggregated scorelines, a
    table bounded by the number of distinct scores.
    """
    counts = matches.groupBy(F.col(S.HOME_GOALS).alias("home_goals"),
                             F.col(S.AWAY_GOALS).alias("away_goals")).agg(
        F.count(F.lit(1)).alias("matches"))
    return counts.withColumn("share", F.col("matches") / F.sum("matches").over(Window.partitionBy()))


def half_time_full_time(matches: DataFrame) -> DataFrame:
    """Half-time outcome against full-time outcome, with the share per half-time outcome."""
    both = matches.where(F.col(S.HT_HOME_GOALS).isNotNull() & F.col(S.HT_AWAY_GOALS).isNotNull())
    counts = both.groupBy(score_outcome(S.HT_HOME_GOALS, S.HT_AWAY_GOALS).alias("ht_outcome"),
                          F.col("outcome").alias("ft_outcome")).agg(
        F.count(F.lit(1)).alias("matches"))
    per_ht = Window.partitionBy("ht_outcome")
    return counts.withColumn("share", F.col("matches") / F.sum("matches").over(per_ht))


def comebacks(matches: DataFrame) -> DataFrame:
    """Per team: matches with a half-time score, comebacks won and leads lost."""
    both = matches.where(F.col(S.HT_HOME_GOALS).isNotNull() & F.col(S.HT_AWAY_GOALS).isNotNull())

    def side(team, ht_for, ht_against, ft_for, ft_against):
        return F.struct(F.col(team).alias("Team"),
                        (F.col(ht_for) - F.col(ht_against)).alias("ht_margin"),
                        (F.col(ft_for) - F.col(ft_against)).alias("ft_margin"))
    rows = both.select(F.inline(F.array(
        side(S.HOME_TEAM, S.HT_HOME_GOALS, S.HT_AWAY_GOALS, S.HOME_GOALS, S.AWAY_GOALS),
        side(S.AWAY_TEAM, S.HT_AWAY_GOALS, S.HT_HOME_GOALS, S.AWAY_GOALS, S.HOME_GOALS))))
    return rows.groupBy("Team").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if((F.col("ht_margin") < 0) & (F.col("ft_margin") > 0)).alias("comebacks"),
        F.count_if((F.col("ht_margin") > 0) & (F.col("ft_margin") < 0)).alias("blown_leads"),
    )


def rest_days(matches: DataFrame) -> DataFrame:
    """Days since each team's previous played match; NULL for its first."""
    rows = team_match_rows(matches, keep=(S.DIVISION, S.DATE))
    prev = Window.partitionBy("Team").orderBy(S.DATE)
    return rows.select(
        S.DIVISION, S.DATE, "Team",
        F.date_diff(F.col(S.DATE), F.lag(S.DATE).over(prev)).cast("int").alias("rest_days"))


def clean_sheets(matches: DataFrame) -> DataFrame:
    """Per season_year and team: played, clean sheets kept and matches without scoring."""
    rows = team_match_rows(matches, keep=("season_year",))
    return rows.groupBy("season_year", "Team").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(F.col("goals_against") == 0).alias("clean_sheets"),
        F.count_if(F.col("goals_for") == 0).alias("failed_to_score"),
    )


def longest_runs(matches: DataFrame) -> DataFrame:
    """Longest unbeaten and winning runs of each team per Division and season_year.

    One ordered window per team and season: at each match the current run is
    the distance to the last result that broke it, and the longest run is
    the maximum of those.  The grouping after the window reuses its
    partitioning, so the only shuffles are the current-match one and the
    window's.
    """
    rows = team_match_rows(matches, keep=(*TABLE, S.DATE))
    key = (*TABLE, "Team")
    ordered = Window.partitionBy(*key).orderBy(S.DATE)
    upto = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    idx = F.row_number().over(ordered)
    last_loss = F.coalesce(F.max(F.when(F.col("points") == 0, F.col("idx"))).over(upto), F.lit(0))
    last_not_won = F.coalesce(F.max(F.when(F.col("points") != 3, F.col("idx"))).over(upto), F.lit(0))
    numbered = rows.select(*key, "points", S.DATE, idx.alias("idx"))
    runs = numbered.select(*key, (F.col("idx") - last_loss).alias("unbeaten"),
                           (F.col("idx") - last_not_won).alias("winning"))
    return runs.groupBy(*key).agg(
        F.count(F.lit(1)).alias("played"),
        F.max("unbeaten").cast("int").alias("longest_unbeaten"),
        F.max("winning").cast("int").alias("longest_winning"),
    )


def goals_trend(matches: DataFrame, competitions: DataFrame) -> DataFrame:
    """Goals per match by season_year and competition kind."""
    kinds = competitions.select(F.col("comp_code").alias(S.DIVISION), "kind")
    joined = matches.join(broadcast_if_small(kinds), S.DIVISION)
    return joined.groupBy("season_year", "kind").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum(F.col(S.HOME_GOALS) + F.col(S.AWAY_GOALS)).cast("bigint").alias("goals"),
    ).withColumn("avg_goals", F.col("goals") / F.col("matches"))


def competition_summary(current: DataFrame, competitions: DataFrame) -> DataFrame:
    """Per competition: kind, tier, current and played matches, seasons, teams, date range.

    ``current`` is the frame of current matches (played or not) with
    ``season_year``.  One pass: each match yields its two team names, the
    home entry carries the match counts, seasons are a small per-competition
    set and teams the one distinct count.  Competitions without matches get
    zero counts.
    """
    played = F.col(S.HOME_GOALS).isNotNull() & F.col(S.AWAY_GOALS).isNotNull()
    names = current.select(
        F.col(S.DIVISION).alias("comp_code"), S.DATE, "season_year", played.alias("played"),
        F.inline(F.array(F.struct(F.lit(True).alias("home"), F.col(S.HOME_TEAM).alias("team")),
                         F.struct(F.lit(False).alias("home"), F.col(S.AWAY_TEAM).alias("team")))))
    per_comp = names.groupBy("comp_code").agg(
        F.count_if("home").alias("matches"),
        F.count_if(F.col("home") & F.col("played")).alias("played"),
        F.size(F.collect_set("season_year")).alias("seasons"),
        F.count_distinct("team").alias("teams"),
        F.min(S.DATE).alias("first_date"),
        F.max(S.DATE).alias("last_date"),
    )
    comps = competitions.select("comp_code", "kind", "tier")
    out = comps.join(per_comp, "comp_code", "left")
    return out.select(
        "comp_code", "kind", "tier",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("matches", "played", "seasons", "teams")],
        "first_date", "last_date",
    )


def home_away_split(matches: DataFrame) -> DataFrame:
    """Per season_year and team: matches and points at home and away, and points per game.

    A points-per-game value is NULL when the team played no match on that side.
    """
    rows = team_match_rows(matches, keep=("season_year",))
    home = F.col("side") == "home"
    out = rows.groupBy("season_year", "Team").agg(
        F.count_if(home).alias("home_played"),
        F.sum(F.when(home, F.col("points")).otherwise(0)).cast("bigint").alias("home_points"),
        F.count_if(~home).alias("away_played"),
        F.sum(F.when(~home, F.col("points")).otherwise(0)).cast("bigint").alias("away_points"),
    )
    return out.withColumns({
        "home_ppg": F.try_divide(F.col("home_points").cast("double"), F.col("home_played").cast("double")),
        "away_ppg": F.try_divide(F.col("away_points").cast("double"), F.col("away_played").cast("double")),
    })


def form_table(matches: DataFrame, last: int = 5) -> DataFrame:
    """Per team and match day: points of this and the team's latest earlier matches, ``last`` in all.

    Only matches of the same Division and season count.
    """
    key = [S.DIVISION, "season_year", "Team"]
    window = Window.partitionBy(*key).orderBy(S.DATE).rowsBetween(1 - last, Window.currentRow)
    return team_match_rows(matches).select(
        *key, S.DATE,
        F.count("points").over(window).cast("int").alias("form_matches"),
        F.sum("points").over(window).cast("int").alias("form_points"))
