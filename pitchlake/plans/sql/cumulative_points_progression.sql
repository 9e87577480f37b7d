-- Running league points of each team through each season.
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
), league AS (
  SELECT * FROM played WHERE Division IN (SELECT comp_code FROM competitions WHERE kind = 'league')
), sides AS (
  SELECT Division, Date, season_year, 'home' AS side, HomeTeam AS Team, FullTimeHomeTeamGoals AS gf, FullTimeAwayTeamGoals AS ga FROM league
  UNION ALL
  SELECT Division, Date, season_year, 'away' AS side, AwayTeam AS Team, FullTimeAwayTeamGoals AS gf, FullTimeHomeTeamGoals AS ga FROM league
), pts AS (
  SELECT *, CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END AS points FROM sides
)
SELECT Division, season_year, Team, Date, CAST(points AS INTEGER) AS points,
       CAST(COUNT(*) OVER w AS BIGINT) AS matches_played,
       CAST(SUM(points) OVER w AS BIGINT) AS cumulative_points
FROM pts
WINDOW w AS (PARTITION BY Division, season_year, Team ORDER BY Date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
