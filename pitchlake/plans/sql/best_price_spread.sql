-- Best market price over the average price per competition and season.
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
), p AS (
  SELECT Division, season_year, MarketMaxHomeTeam AS best, MarketAvgHomeTeam AS mean FROM cy
  UNION ALL SELECT Division, season_year, MarketMaxDraw, MarketAvgDraw FROM cy
  UNION ALL SELECT Division, season_year, MarketMaxAwayTeam, MarketAvgAwayTeam FROM cy
)
SELECT Division, season_year, CAST(COUNT(*) AS BIGINT) AS prices, AVG(best / mean - 1) AS avg_spread, MAX(best / mean - 1) AS max_spread
FROM p WHERE (best IS NOT NULL AND NOT isnan(best) AND best > 1) AND (mean IS NOT NULL AND NOT isnan(mean) AND mean > 1) GROUP BY Division, season_year
