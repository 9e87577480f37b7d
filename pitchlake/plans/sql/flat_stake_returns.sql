-- Profit from one unit on every selection at the listed price, per season.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY Division, Date, HomeTeam, AwayTeam ORDER BY LoadedAt DESC) AS rn
    FROM match_records
    WHERE HomeTeam IS NOT NULL AND AwayTeam IS NOT NULL
  ) WHERE rn = 1
), cy AS (
  SELECT *, CASE WHEN regexp_matches(Season, '^[0-9]{4}') THEN CAST(substr(Season, 1, 4) AS INTEGER) END AS season_year FROM cur
), played AS (
  SELECT *, CASE WHEN FullTimeHomeTeamGoals > FullTimeAwayTeamGoals THEN 'H'
                 WHEN FullTimeHomeTeamGoals < FullTimeAwayTeamGoals THEN 'A' ELSE 'D' END AS outcome
  FROM cy WHERE FullTimeHomeTeamGoals IS NOT NULL AND FullTimeAwayTeamGoals IS NOT NULL
), bets AS (
  SELECT season_year, outcome, 'H' AS selection, B365HomeTeam AS price FROM played
  UNION ALL SELECT season_year, outcome, 'D', B365Draw FROM played
  UNION ALL SELECT season_year, outcome, 'A', B365AwayTeam FROM played
), agg AS (
  SELECT season_year, selection, CAST(COUNT(*) AS BIGINT) AS bets,
         COALESCE(SUM(CASE WHEN outcome = selection THEN price END), 0.0) AS returns
  FROM bets WHERE (price IS NOT NULL AND NOT isnan(price) AND price > 1) GROUP BY season_year, selection
)
SELECT season_year, selection, bets, returns, returns - bets AS profit, (returns - bets) / bets AS roi FROM agg
