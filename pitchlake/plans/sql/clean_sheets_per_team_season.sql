-- Clean sheets and matches without scoring per team and season.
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
), sides AS (
  SELECT Division, Date, season_year, 'home' AS side, HomeTeam AS Team, FullTimeHomeTeamGoals AS gf, FullTimeAwayTeamGoals AS ga FROM played
  UNION ALL
  SELECT Division, Date, season_year, 'away' AS side, AwayTeam AS Team, FullTimeAwayTeamGoals AS gf, FullTimeHomeTeamGoals AS ga FROM played
), pts AS (
  SELECT *, CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END AS points FROM sides
)
SELECT season_year, Team, CAST(COUNT(*) AS BIGINT) AS played,
       CAST(COUNT(CASE WHEN ga = 0 THEN 1 END) AS BIGINT) AS clean_sheets,
       CAST(COUNT(CASE WHEN gf = 0 THEN 1 END) AS BIGINT) AS failed_to_score
FROM pts GROUP BY season_year, Team
