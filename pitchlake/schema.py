"""Column names, types and fixed maps of the match data model.

A match row is two-sided: every measure appears once for the home team and
once for the away team.  The lists below are the single place that names
those columns; operators take them as defaults so they also fit other
two-sided record tables.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Key columns of a match row, in stored order.
DATE = "Date"
SEASON = "Season"
TIME = "Time"
HOME_TEAM = "HomeTeam"
AWAY_TEAM = "AwayTeam"
HOME_GOALS = "FullTimeHomeTeamGoals"
AWAY_GOALS = "FullTimeAwayTeamGoals"
RESULT = "FullTimeResult"
HT_HOME_GOALS = "HalfTimeHomeTeamGoals"
HT_AWAY_GOALS = "HalfTimeAwayTeamGoals"

# Lake columns added when a delivered file is loaded.
DIVISION = "Division"
SOURCE_FILE = "SourceFile"
LOADED_AT = "LoadedAt"

# Statistic stems; the stored names are "HomeTeam<stem>" and "AwayTeam<stem>".
STAT_STEMS = ("Shots", "ShotsOnTarget", "Corners", "Fouls", "YellowCards", "RedCards")
HOME_STATS = tuple(f"HomeTeam{s}" for s in STAT_STEMS)
AWAY_STATS = tuple(f"AwayTeam{s}" for s in STAT_STEMS)
# Stored order of the twelve statistic columns: home and away interleaved.
STAT_COLUMNS = tuple(c for pair in zip(HOME_STATS, AWAY_STATS) for c in pair)

# Sentinel the source writes for "statistic not recorded".
NOT_RECORDED = -1

# The fifteen betting-odds columns, in stored order.
ODDS_COLUMNS = (
    "B365HomeTeam", "B365Draw", "B365AwayTeam",
    "B365_Over_2_5_Goals", "B365_Under_2_5_Goals",
    "MarketMaxHomeTeam", "MarketMaxDraw", "MarketMaxAwayTeam",
    "MarketAvgHomeTeam", "MarketAvgDraw", "MarketAvgAwayTeam",
    "MarketMaxOver2_5Goals", "MarketMaxUnder2_5Goals",
    "MarketAvgOver2_5Goals", "MarketAvgUnder2_5Goals",
)

# Columns removed before the season roll-up: kick-off time and all odds.
TIME_AND_ODDS = (TIME,) + ODDS_COLUMNS

# Half-time goals are filled with 0 when missing.
HALF_TIME_GOALS = (HT_HOME_GOALS, HT_AWAY_GOALS)

# Dotted odds headers of delivered CSV files and their names after ingestion.
# The map is irregular: only the B365 pair gains extra underscores.
DOTTED_HEADER_RENAMES = {
    "B365Over2.5Goals": "B365_Over_2_5_Goals",
    "B365Under2.5Goals": "B365_Under_2_5_Goals",
    "MarketMaxOver2.5Goals": "MarketMaxOver2_5Goals",
    "MarketMaxUnder2.5Goals": "MarketMaxUnder2_5Goals",
    "MarketAvgOver2.5Goals": "MarketAvgOver2_5Goals",
    "MarketAvgUnder2.5Goals": "MarketAvgUnder2_5Goals",
}

# Cell texts that mean "missing" in delivered CSV files, in every column.
NULL_TOKENS = ("", "NA", "nan", "N/A", "NULL")

# The 37 match columns in stored order, with their types.
MATCH_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    (DATE, T.DateType()),
    (SEASON, T.StringType()),
    (TIME, T.StringType()),
    (HOME_TEAM, T.StringType()),
    (AWAY_TEAM, T.StringType()),
    (HOME_GOALS, T.IntegerType()),
    (AWAY_GOALS, T.IntegerType()),
    (RESULT, T.StringType()),
    (HT_HOME_GOALS, T.IntegerType()),
    (HT_AWAY_GOALS, T.IntegerType()),
    *((c, T.IntegerType()) for c in STAT_COLUMNS),
    *((c, T.DoubleType()) for c in ODDS_COLUMNS),
)
MATCH_COLUMNS = tuple(name for name, _ in MATCH_FIELDS)

LAKE_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    (DIVISION, T.StringType()),
    (SOURCE_FILE, T.StringType()),
    (LOADED_AT, T.TimestampNTZType()),
)

# The 40 columns of a raw-lake match row.
RECORD_FIELDS = MATCH_FIELDS + LAKE_FIELDS
RECORD_COLUMNS = tuple(name for name, _ in RECORD_FIELDS)
RECORD_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RECORD_FIELDS])

# Identity of a match: a team plays at most once a day in a competition.
MATCH_KEY = (DIVISION, DATE, HOME_TEAM, AWAY_TEAM)

# Extra text columns some delivered files carry.
EXTRA_TEXT_COLUMNS = ("Attendance", "Notes")

# The season table: one row per season and team.
SEASON_MEASURES = (
    "TotalGoals", "TotalMatch", "TotalWins", "TotalLosses", "TotalDraw",
    "TotalTeamShot", "TotalShotOnTarget", "TotalCorners", "TotalFouls",
    "TotalYellowCard", "TotalRedCard",
)
# Statistic stem behind each statistic total.
STAT_TOTALS = dict(zip(SEASON_MEASURES[5:], STAT_STEMS))
SEASON_BOUNDS = ("SeasonStartDate", "SeasonEndDate")
SEASON_TABLE_COLUMNS = ("Season", "Team") + SEASON_MEASURES + SEASON_BOUNDS
SEASON_TABLE_SCHEMA = T.StructType(
    [T.StructField("Season", T.StringType()), T.StructField("Team", T.StringType())]
    + [T.StructField(m, T.LongType()) for m in SEASON_MEASURES]
    + [T.StructField(b, T.DateType()) for b in SEASON_BOUNDS])

# Name of the published season table and of its Parquet object.
SEASON_TABLE_NAME = "team_wise_season_stats"
