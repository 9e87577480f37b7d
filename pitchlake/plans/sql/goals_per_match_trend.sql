-- Goals per match by season and competition kind.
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
SELECT season_year, kind, CAST(COUNT(*) AS BIGINT) AS matches,
       CAST(SUM(FullTimeHomeTeamGoals + FullTimeAwayTeamGoals) AS BIGINT) AS goals,
       SUM(FullTimeHomeTeamGoals + FullTimeAwayTeamGoals) / COUNT(*) AS avg_goals
FROM played JOIN competitions ON Division = comp_code
GROUP BY season_year, kind
