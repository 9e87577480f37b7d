-- Home and away matches, points and points per game per team and season year.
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
), s AS (
  SELECT season_year, HomeTeam AS Team, 1 AS home,
         CASE WHEN FullTimeHomeTeamGoals > FullTimeAwayTeamGoals THEN 3
              WHEN FullTimeHomeTeamGoals = FullTimeAwayTeamGoals THEN 1 ELSE 0 END AS points
  FROM played
  UNION ALL
  SELECT season_year, AwayTeam, 0,
         CASE WHEN FullTimeAwayTeamGoals > FullTimeHomeTeamGoals THEN 3
              WHEN FullTimeAwayTeamGoals = FullTimeHomeTeamGoals THEN 1 ELSE 0 END
  FROM played
), g AS (
  SELECT season_year, Team,
         CAST(COUNT(CASE WHEN home = 1 THEN 1 END) AS BIGINT) AS home_played,
         CAST(SUM(CASE WHEN home = 1 THEN points ELSE 0 END) AS BIGINT) AS home_points,
         CAST(COUNT(CASE WHEN home = 0 THEN 1 END) AS BIGINT) AS away_played,
         CAST(SUM(CASE WHEN home = 0 THEN points ELSE 0 END) AS BIGINT) AS away_points
  FROM s GROUP BY season_year, Team
)
SELECT *, CAST(home_points AS DOUBLE) / NULLIF(home_played, 0) AS home_ppg,
       CAST(away_points AS DOUBLE) / NULLIF(away_played, 0) AS away_ppg
FROM g
