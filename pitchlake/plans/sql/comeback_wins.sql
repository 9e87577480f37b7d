-- Comebacks and blown half-time leads per team.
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
  SELECT HomeTeam AS Team, HalfTimeHomeTeamGoals - HalfTimeAwayTeamGoals AS htm, FullTimeHomeTeamGoals - FullTimeAwayTeamGoals AS ftm
  FROM played WHERE HalfTimeHomeTeamGoals IS NOT NULL AND HalfTimeAwayTeamGoals IS NOT NULL
  UNION ALL
  SELECT AwayTeam, HalfTimeAwayTeamGoals - HalfTimeHomeTeamGoals, FullTimeAwayTeamGoals - FullTimeHomeTeamGoals
  FROM played WHERE HalfTimeHomeTeamGoals IS NOT NULL AND HalfTimeAwayTeamGoals IS NOT NULL
)
SELECT Team, CAST(COUNT(*) AS BIGINT) AS matches,
       CAST(COUNT(CASE WHEN htm < 0 AND ftm > 0 THEN 1 END) AS BIGINT) AS comebacks,
       CAST(COUNT(CASE WHEN htm > 0 AND ftm < 0 THEN 1 END) AS BIGINT) AS blown_leads
FROM s GROUP BY Team
