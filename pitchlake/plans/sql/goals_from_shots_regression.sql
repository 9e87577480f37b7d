-- Least-squares line of a side's goals on its shots on target, per competition.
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
), pts AS (
  SELECT Division, CAST(NULLIF(HomeTeamShotsOnTarget, -1) AS DOUBLE) AS x, CAST(FullTimeHomeTeamGoals AS DOUBLE) AS y FROM played
  UNION ALL
  SELECT Division, CAST(NULLIF(AwayTeamShotsOnTarget, -1) AS DOUBLE), CAST(FullTimeAwayTeamGoals AS DOUBLE) FROM played
), g AS (
  SELECT Division, COUNT(*) AS n, covar_pop(x, y) AS cxy, var_pop(x) AS vx, var_pop(y) AS vy, AVG(x) AS mx, AVG(y) AS my
  FROM pts WHERE x IS NOT NULL GROUP BY Division
)
SELECT Division, CAST(n AS BIGINT) AS n,
       CASE WHEN vx > 0 THEN my - cxy / vx * mx END AS intercept,
       CASE WHEN vx > 0 THEN cxy / vx END AS slope,
       CASE WHEN vx > 0 AND vy > 0 THEN cxy * cxy / (vx * vy) END AS r2
FROM g
