-- Per competition: current and played matches, seasons, teams and dates.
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
), d AS (
  SELECT Division, COUNT(*) AS matches,
         COUNT(CASE WHEN FullTimeHomeTeamGoals IS NOT NULL AND FullTimeAwayTeamGoals IS NOT NULL THEN 1 END) AS played,
         COUNT(DISTINCT season_year) AS seasons, MIN(Date) AS first_date, MAX(Date) AS last_date
  FROM cy GROUP BY Division
), t AS (
  SELECT Division, COUNT(DISTINCT team) AS teams FROM (
    SELECT Division, HomeTeam AS team FROM cy UNION ALL SELECT Division, AwayTeam FROM cy) GROUP BY Division
)
SELECT comp_code, kind, tier, CAST(COALESCE(d.matches, 0) AS BIGINT) AS matches,
       CAST(COALESCE(d.played, 0) AS BIGINT) AS played, CAST(COALESCE(d.seasons, 0) AS BIGINT) AS seasons,
       CAST(COALESCE(t.teams, 0) AS BIGINT) AS teams, d.first_date, d.last_date
FROM competitions LEFT JOIN d ON comp_code = d.Division LEFT JOIN t ON comp_code = t.Division
