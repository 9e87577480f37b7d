"""Named queries over a folder of tables.

Every function here takes ``(spark, folder)``: ``folder`` holds the input
tables as ``<name>.parquet`` (``match_records``, ``competitions``,
``landing_lines``).  Each returns a lazy DataFrame; jobs with side effects
(writes, catalog loads) run them and return what they wrote, read back.
Scratch output goes to a fresh run folder below the session's work root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake import schema as S
from pitchlake.functions.columns import season_year
from pitchlake.operators import cleaning, curation, current, estimates, models, odds, ratings, results, season_log, seasons
from pitchlake.plans import ingest, jobs, reports
from pitchlake.session import run_folder
from pitchlake.sources import lake, landing, tables, team_index


def _season_table_job(spark: SparkSession, folder: str, perspective: str) -> DataFrame:
    cfg = jobs.LakeConfig(root=run_folder(spark, "season-table"), perspective=perspective)
    return jobs.season_job(spark, tables.match_records(spark, folder), cfg)


def team_season_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Season table (team perspective), published to the transformed zone and loaded."""
    return _season_table_job(spark, folder, "team")


def team_season_stats_home_perspective(spark: SparkSession, folder: str) -> DataFrame:
    """Season table counting 'H' as a win and 'A' as a loss for both sides."""
    return _season_table_job(spark, folder, "home")


def season_table(spark: SparkSession, folder: str) -> DataFrame:
    """The team-perspective season table as a lazy frame, without publishing it."""
    return seasons.season_table(tables.match_records(spark, folder))


def team_season_stats_by_division(spark: SparkSession, folder: str) -> DataFrame:
    """Season table with one row per competition, season and team."""
    return seasons.season_table(tables.match_records(spark, folder), by=(S.DIVISION, S.SEASON))


def home_side_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Home-side totals per season and home team (goals, matches, outcomes, recorded statistics)."""
    return seasons.side_totals(tables.match_records(spark, folder), "home")


def away_side_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Away-side totals per season and away team, outcomes from the away team's view."""
    return seasons.side_totals(tables.match_records(spark, folder), "away")


def merge_side_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Union of home and away totals, re-aggregated per season and team."""
    records = tables.match_records(spark, folder)
    both = seasons.union_sides(seasons.side_totals(records, "home"), seasons.side_totals(records, "away"))
    return seasons.merge_side_totals(both)


def season_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """One row per season label with its fixed 1 August start and 31 May end."""
    return seasons.season_bounds(tables.match_records(spark, folder))


# Dashboard views over the season table ---------------------------------------------------

def outcome_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Season rows, matches, wins, losses and draws per team across all seasons."""
    return reports.outcome_overview(season_table(spark, folder))


def shooting_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    """Goals, shots and shots on target per team with accuracy and conversion ratios."""
    return reports.shooting(season_table(spark, folder))


def discipline_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fouls, yellow cards and red cards per team and season; NULL when not recorded."""
    return reports.discipline(season_table(spark, folder))


DASHBOARD_SEASONS = ("2019-2020", "2020-2021")


def season_team_filter(spark: SparkSession, folder: str) -> DataFrame:
    """The season table restricted to the 2019-2020 and 2020-2021 seasons, all teams."""
    return reports.select_seasons_teams(season_table(spark, folder), seasons=DASHBOARD_SEASONS)


# Cleaning and side operators --------------------------------------------------------------

def drop_time_and_odds(spark: SparkSession, folder: str) -> DataFrame:
    """Match rows without kick-off time and the fifteen odds columns."""
    return cleaning.drop_time_and_odds(tables.match_records(spark, folder))


def fill_half_time_goals(spark: SparkSession, folder: str) -> DataFrame:
    """Match rows (time and odds dropped) with missing half-time goals set to 0."""
    return drop_time_and_odds(spark, folder).transform(cleaning.fill_half_time_goals)


def fill_stat_sentinel(spark: SparkSession, folder: str) -> DataFrame:
    """Match rows (time and odds dropped) with missing statistics set to the -1 sentinel."""
    return drop_time_and_odds(spark, folder).transform(cleaning.fill_stat_sentinel)


def mask_stat_sentinel(spark: SparkSession, folder: str) -> DataFrame:
    """Match rows (time and odds dropped) with the -1 sentinel turned back into NULL."""
    return drop_time_and_odds(spark, folder).transform(cleaning.mask_stat_sentinel)


def outcome_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Exact-code flags for home win, away win and draw on every match row."""
    records = tables.match_records(spark, folder)
    return seasons.outcome_flags(records).select(
        S.DIVISION, S.DATE, S.HOME_TEAM, S.AWAY_TEAM, S.LOADED_AT, S.RESULT, "is_h", "is_a", "is_d")


def team_side_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Two rows per match row, one per side, with side-relative measures."""
    return seasons.team_side_rows(tables.match_records(spark, folder))


# Results over current matches -------------------------------------------------------------

def _played(spark: SparkSession, folder: str, columns=()) -> DataFrame:
    return current.played_matches(tables.match_records(spark, folder), columns)


def _league_played(spark: SparkSession, folder: str, columns=()) -> DataFrame:
    return current.league_only(_played(spark, folder, columns), tables.competitions(spark, folder))


def league_standings(spark: SparkSession, folder: str) -> DataFrame:
    """League tables per competition and season from current played league matches."""
    return results.league_standings(_league_played(spark, folder))


def head_to_head_records(spark: SparkSession, folder: str) -> DataFrame:
    """All-time record of every pair of teams that met, in any competition."""
    return results.head_to_head(_played(spark, folder))


def team_recent_form(spark: SparkSession, folder: str) -> DataFrame:
    """Points from each team's previous five played matches, before every match."""
    return results.recent_form(_played(spark, folder))


def team_form_table(spark: SparkSession, folder: str) -> DataFrame:
    """Points of each team over its last five league matches of the season, match day by match day."""
    return results.form_table(_league_played(spark, folder))


def match_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered version of each match with the period in which it was valid."""
    return current.match_versions(tables.match_records(spark, folder))


def cumulative_points_progression(spark: SparkSession, folder: str) -> DataFrame:
    """Running league points of each team through each season, match by match."""
    return results.cumulative_points(_league_played(spark, folder))


def home_advantage_by_season(spark: SparkSession, folder: str) -> DataFrame:
    """Home win share and mean goals per side per competition and season."""
    return results.home_advantage(_played(spark, folder))


def scoreline_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """How often each full-time score occurs among current played matches."""
    return results.scoreline_frequency(_played(spark, folder))


def half_time_full_time_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Half-time outcome against full-time outcome, with shares."""
    return results.half_time_full_time(_played(spark, folder, S.HALF_TIME_GOALS))


def comeback_wins(spark: SparkSession, folder: str) -> DataFrame:
    """Per team: matches won after trailing and lost after leading at half-time."""
    return results.comebacks(_played(spark, folder, S.HALF_TIME_GOALS))


def rest_days_between_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Days since each team's previous played match, across competitions."""
    return results.rest_days(_played(spark, folder))


def clean_sheets_per_team_season(spark: SparkSession, folder: str) -> DataFrame:
    """Clean sheets and matches without scoring per team and season year."""
    return results.clean_sheets(_played(spark, folder))


def unbeaten_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Longest unbeaten and winning runs per team in each league season."""
    return results.longest_runs(_league_played(spark, folder))


def goals_per_match_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Goals per match by season year and competition kind."""
    return results.goals_trend(_played(spark, folder), tables.competitions(spark, folder))


def competition_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per competition: current and played matches, seasons, teams and date range."""
    cur = current.current_matches(tables.match_records(spark, folder),
                                  [*S.MATCH_KEY, S.SEASON, S.HOME_GOALS, S.AWAY_GOALS])
    cur = cur.withColumn("season_year", season_year(S.SEASON))
    return results.competition_summary(cur, tables.competitions(spark, folder))


# Betting markets ----------------------------------------------------------------------------

ODDS_3WAY = ("B365HomeTeam", "B365Draw", "B365AwayTeam")


def _current_with_year(spark: SparkSession, folder: str, columns) -> DataFrame:
    cur = current.current_matches(tables.match_records(spark, folder), [*S.MATCH_KEY, S.SEASON, *columns])
    return cur.withColumn("season_year", season_year(S.SEASON))


def bookmaker_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Average overround of the home-draw-away market per competition and season."""
    return odds.bookmaker_margin(_current_with_year(spark, folder, ODDS_3WAY))


def implied_probability_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Implied home-win probability against the observed share, in ten bins."""
    return odds.calibration(_played(spark, folder, ODDS_3WAY))


def favourite_win_rate(spark: SparkSession, folder: str) -> DataFrame:
    """How often the bookmaker's strict favourite wins, per season year."""
    return odds.favourite_win_rate(_played(spark, folder, ODDS_3WAY))


def flat_stake_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Profit from one unit on every home win, draw or away win, per season year."""
    return odds.flat_stake_returns(_played(spark, folder, ODDS_3WAY))


def over_under_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Share of three-goal matches against the implied over-2.5 probability."""
    return odds.over_under(_played(spark, folder, (odds.OVER, odds.UNDER)))


def best_price_spread(spark: SparkSession, folder: str) -> DataFrame:
    """How far the best market price exceeds the average, per competition and season."""
    cols = [c for pair in odds.MARKET_PAIRS for c in pair]
    return odds.best_price_spread(_current_with_year(spark, folder, cols))


# Data quality -------------------------------------------------------------------------------


# Estimates and fits -------------------------------------------------------------------------

def approx_distinct_teams_per_season(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch estimate of distinct team names per season year, with exact row counts."""
    return estimates.distinct_teams_per_season(tables.match_records(spark, folder))


def approx_goal_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of goals and shots per competition."""
    return estimates.goal_quantiles(tables.match_records(spark, folder))


def sampled_season_goal_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total goals per season year estimated from a seeded one-in-ten sample."""
    return estimates.sampled_goal_totals(tables.match_records(spark, folder))


def goals_from_shots_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares line of a side's goals on its shots on target, per competition."""
    played = _played(spark, folder, ("HomeTeamShotsOnTarget", "AwayTeamShotsOnTarget"))
    return estimates.least_squares_line(estimates.goals_on_target_points(played), "x", "y", S.DIVISION)


# Landed CSV files ---------------------------------------------------------------------------

def ingest_landing_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of landed CSV files, written to the raw zone with bad lines quarantined."""
    cfg = jobs.LakeConfig(root=run_folder(spark, "ingest"))
    return ingest.ingest_landing(spark, tables.landing_lines(spark, folder), cfg)


def csv_cell_scan(spark: SparkSession, folder: str) -> DataFrame:
    """One text cell per header column and data line of landed CSV files, before typing."""
    return landing.cells(tables.landing_lines(spark, folder))


def rename_dotted_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Every header field of every landed file with its name after the dotted-name map."""
    return landing.header_fields(tables.landing_lines(spark, folder))


def time_as_text(spark: SparkSession, folder: str) -> DataFrame:
    """Kick-off time as written, for accepted lines of files that have a Time column."""
    lines = tables.landing_lines(spark, folder)
    accepted = landing.accepted_rows(landing.typed_lines(lines))
    with_time = landing.headers(lines).where(F.array_contains("renamed", S.TIME)).select("file_name")
    return accepted.join(with_time, "file_name", "left_semi").select("file_name", "line_no", S.TIME)


def landing_file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: accepted or refused, header width and line accounting."""
    lines = tables.landing_lines(spark, folder)
    return landing.file_manifest(lines, landing.typed_lines(lines))


def landing_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed CSV file: known columns it lacks, unknown ones it adds, order changes."""
    return landing.schema_drift(tables.landing_lines(spark, folder))


def csv_to_parquet_convert(spark: SparkSession, folder: str) -> DataFrame:
    """Each landed CSV file written as its own Parquet object, with a per-file report."""
    out = run_folder(spark, "converted")
    return ingest.convert_landing_files(spark, tables.landing_lines(spark, folder), out)


def monthly_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Full reload: ingest landed files, rebuild the partitioned table, rebuild the season table."""
    cfg = jobs.LakeConfig(root=run_folder(spark, "refresh"))
    return ingest.monthly_refresh(spark, tables.match_records(spark, folder),
                                  tables.landing_lines(spark, folder), cfg)


# Lake zones and catalog tables --------------------------------------------------------------

def publish_lake_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all rows as raw/matches, then republish only rows from 2020 on under the same name."""
    root = run_folder(spark, "publish")
    records = tables.match_records(spark, folder)
    lake.publish(records, root, "raw", "matches")
    lake.publish(records.where(F.col(S.DATE) >= F.lit("2020-01-01").cast("date")), root, "raw", "matches")
    return lake.read_object(spark, root, "raw", "matches")


def external_table_over_zone(spark: SparkSession, folder: str) -> DataFrame:
    """One raw object per competition, then an external table over raw/*.parquet."""
    root = run_folder(spark, "external")
    lake.publish_split(tables.match_records(spark, folder), root, "raw", S.DIVISION)
    lake.external_table(spark, "raw.match_records_by_division", f"{root}/raw/*.parquet")
    return lake.scan_table(spark, "raw.match_records_by_division", S.RECORD_COLUMNS)


def _partitioned(spark: SparkSession, folder: str, name: str) -> str:
    cfg = jobs.LakeConfig(root=run_folder(spark, "partitioned"))
    lake.replace_partitioned_table(tables.match_records(spark, folder), name, cfg.table_location(name))
    return name


def partitioned_replace_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per partition of the match table rebuilt partitioned by Date."""
    return lake.partition_counts(spark, _partitioned(spark, folder, "lake.matches_by_date"))


DATE_RANGE = ("2020-03-01", "2020-05-31")


def date_range_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of 1 March to 31 May 2020 read from the date-partitioned table (partitions pruned)."""
    name = _partitioned(spark, folder, "lake.matches_by_date")
    return lake.scan_date_range(spark, name, *DATE_RANGE)


def warehouse_partitioned_load(spark: SparkSession, folder: str) -> DataFrame:
    """The raw zone registered as an external table and copied into the partitioned table."""
    cfg = jobs.LakeConfig(root=run_folder(spark, "warehouse"))
    lake.publish(tables.match_records(spark, folder), cfg.root, cfg.raw_zone, "match_records")
    return ingest.warehouse_load(spark, cfg)


def warehouse_table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """match_records registered as catalog table raw.match_records, read by that name."""
    lake.external_table(spark, "raw.match_records", tables.table_path(folder, "match_records"))
    return lake.scan_table(spark, "raw.match_records")


def season_stats_snappy_sink(spark: SparkSession, folder: str) -> DataFrame:
    """The season table written as Snappy Parquet to the transformed zone, read back."""
    root = run_folder(spark, "snappy")
    lake.publish(season_table(spark, folder).select(*S.SEASON_TABLE_COLUMNS), root, "transformed",
                 S.SEASON_TABLE_NAME, compression="snappy")
    return lake.read_object(spark, root, "transformed", S.SEASON_TABLE_NAME)


TRUNCATE_SPLIT = "2010-01-01"
SECOND_LOAD_COLUMNS = (S.DATE, S.DIVISION, S.HOME_TEAM, S.AWAY_TEAM, S.HOME_GOALS, S.AWAY_GOALS)


def truncate_and_load_table(spark: SparkSession, folder: str) -> DataFrame:
    """Load rows before 2010 into lake.matches, then replace them with later rows and six columns."""
    cfg = jobs.LakeConfig(root=run_folder(spark, "truncate"))
    records = tables.match_records(spark, folder)
    split = F.lit(TRUNCATE_SPLIT).cast("date")
    location = cfg.table_location("lake.matches")
    first = lake.publish(records.where(F.col(S.DATE) < split), cfg.root, "raw", "first_load")
    lake.truncate_and_load(spark, first, "lake.matches", location)
    second = lake.publish(records.where(F.col(S.DATE) >= split).select(*SECOND_LOAD_COLUMNS),
                          cfg.root, "raw", "second_load")
    return lake.truncate_and_load(spark, second, "lake.matches", location)


def csv_write_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """All match rows written as CSV with a header, then read back with the declared types."""
    path = run_folder(spark, "csv") + "/match_records.csv"
    lake.write_csv(tables.match_records(spark, folder).select(*S.RECORD_COLUMNS), path)
    return lake.read_csv(spark, path)


# Incremental maintenance --------------------------------------------------------------------

REPLAY_BATCHES = 4


# Ratings and models -------------------------------------------------------------------------

def elo_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Elo rating, matches and peak of every team in every league, replayed in date order."""
    return ratings.elo(_league_played(spark, folder))


def team_dominance_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of teams on the loser-to-winner graph of played matches."""
    return ratings.pagerank(_played(spark, folder))


def massey_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares goal-difference ratings per league season."""
    return ratings.massey(_league_played(spark, folder))


def poisson_team_strength(spark: SparkSession, folder: str) -> DataFrame:
    """Attack and defence strengths per league season by Poisson maximum likelihood."""
    return ratings.poisson_strength(_league_played(spark, folder))


def outcome_model_from_odds(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome probabilities learned from odds on seasons to 2019, predicted from 2020 on."""
    return models.outcome_model(_played(spark, folder, ODDS_3WAY))


# Further dashboard analyses ------------------------------------------------------------------

def home_away_split(spark: SparkSession, folder: str) -> DataFrame:
    """Home and away points per game of every team in every season, from current played matches."""
    return results.home_away_split(_played(spark, folder))


def discipline_per_match(spark: SparkSession, folder: str) -> DataFrame:
    """Fouls and cards per recorded match per team and season label, repeats counted."""
    sides = seasons.team_side_rows(tables.match_records(spark, folder), keep=(S.SEASON,))
    return reports.discipline_per_match(sides)


# The clean match table --------------------------------------------------------------------

def curated_match_table(spark: SparkSession, folder: str) -> DataFrame:
    """The clean match table, written to the transformed zone; rows without two teams go to quarantine."""
    root, records = run_folder(spark, "curated"), tables.match_records(spark, folder)
    lake.publish(records.where(~curation.has_both_teams()), root, "quarantine", "matches_without_teams")
    lake.publish(curation.curated_matches(records), root, "transformed", "curated_matches")
    return lake.read_object(spark, root, "transformed", "curated_matches")


def league_fixture_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Fixtures of every league season that have no result or more than one."""
    matches = curation.curated_matches(tables.match_records(spark, folder), (*S.MATCH_KEY, S.SEASON, S.HOME_GOALS, S.AWAY_GOALS))
    return curation.fixture_gaps(matches, tables.competitions(spark, folder))


def season_table_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """What every monthly refresh changed in the season table."""
    return season_log.season_table_changes(tables.match_records(spark, folder))


def dashboard_totals_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Outcomes, goals, shooting and discipline per team and season, per team, per season and overall."""
    return reports.totals_by_level(season_table(spark, folder))


def team_match_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """All match rows of the two busiest teams, found in a table stored by team."""
    path, records = run_folder(spark, "by-team"), tables.match_records(spark, folder)
    team_index.store_by_team(records, path)
    return team_index.matches_of_teams(spark, path, team_index.busiest_teams(records, 2)).select(*S.RECORD_COLUMNS)


# Forecasts --------------------------------------------------------------------------------

def _league_fixtures(spark: SparkSession, folder: str, columns: tuple[str, ...] = ()) -> DataFrame:
    """Current league matches, played or not."""
    wanted = [*S.MATCH_KEY, S.SEASON, S.HOME_GOALS, S.AWAY_GOALS, *columns]
    return current.league_only(current.current_matches(tables.match_records(spark, folder), wanted).select(*wanted),
                               tables.competitions(spark, folder))
