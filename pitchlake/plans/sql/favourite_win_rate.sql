-- How often the strictly cheapest outcome happens, per season.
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
  SELECT season_year, outcome,
         CASE WHEN B365HomeTeam < B365Draw AND B365HomeTeam < B365AwayTeam THEN 'H'
              WHEN B365Draw < B365HomeTeam AND B365Draw < B365AwayTeam THEN 'D'
              WHEN B365AwayTeam < B365HomeTeam AND B365AwayTeam < B365Draw THEN 'A' END AS fav
  FROM played WHERE (B365HomeTeam IS NOT NULL AND NOT isnan(B365HomeTeam) AND B365HomeTeam > 1) AND (B365Draw IS NOT NULL AND NOT isnan(B365Draw) AND B365Draw > 1) AND (B365AwayTeam IS NOT NULL AND NOT isnan(B365AwayTeam) AND B365AwayTeam > 1)
)
SELECT season_year, CAST(COUNT(*) AS BIGINT) AS matches, CAST(COUNT(CASE WHEN fav = outcome THEN 1 END) AS BIGINT) AS favourite_wins,
       COUNT(CASE WHEN fav = outcome THEN 1 END) / COUNT(*) AS share
FROM m WHERE fav IS NOT NULL GROUP BY season_year
