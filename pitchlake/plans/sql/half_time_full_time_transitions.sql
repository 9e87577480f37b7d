-- Half-time against full-time outcome counts and shares.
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
), c AS (
  SELECT CASE WHEN HalfTimeHomeTeamGoals > HalfTimeAwayTeamGoals THEN 'H'
              WHEN HalfTimeHomeTeamGoals < HalfTimeAwayTeamGoals THEN 'A' ELSE 'D' END AS ht_outcome,
         outcome AS ft_outcome, CAST(COUNT(*) AS BIGINT) AS matches
  FROM played WHERE HalfTimeHomeTeamGoals IS NOT NULL AND HalfTimeAwayTeamGoals IS NOT NULL
  GROUP BY 1, 2
)
SELECT ht_outcome, ft_outcome, matches, matches / SUM(matches) OVER (PARTITION BY ht_outcome) AS share FROM c
