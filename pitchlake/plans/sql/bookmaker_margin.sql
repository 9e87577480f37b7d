-- Home-draw-away overround per competition and season.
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
), m AS (
  SELECT Division, season_year, 1 / B365HomeTeam + 1 / B365Draw + 1 / B365AwayTeam - 1 AS margin FROM cy WHERE (B365HomeTeam IS NOT NULL AND NOT isnan(B365HomeTeam) AND B365HomeTeam > 1) AND (B365Draw IS NOT NULL AND NOT isnan(B365Draw) AND B365Draw > 1) AND (B365AwayTeam IS NOT NULL AND NOT isnan(B365AwayTeam) AND B365AwayTeam > 1)
)
SELECT Division, season_year, CAST(COUNT(*) AS BIGINT) AS matches, AVG(margin) AS avg_margin,
       MIN(margin) AS min_margin, MAX(margin) AS max_margin
FROM m GROUP BY Division, season_year
