-- Home, draw and away shares and mean goals per competition and season.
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
)
SELECT Division, season_year, CAST(COUNT(*) AS BIGINT) AS matches,
       CAST(COUNT(CASE WHEN outcome = 'H' THEN 1 END) AS BIGINT) AS home_wins,
       CAST(COUNT(CASE WHEN outcome = 'D' THEN 1 END) AS BIGINT) AS draws,
       CAST(COUNT(CASE WHEN outcome = 'A' THEN 1 END) AS BIGINT) AS away_wins,
       COUNT(CASE WHEN outcome = 'H' THEN 1 END) / COUNT(*) AS home_win_rate,
       AVG(FullTimeHomeTeamGoals) AS avg_home_goals, AVG(FullTimeAwayTeamGoals) AS avg_away_goals
FROM played GROUP BY Division, season_year
