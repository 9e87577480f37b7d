-- Over-2.5 share against the implied over probability, per season.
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
  SELECT season_year, FullTimeHomeTeamGoals + FullTimeAwayTeamGoals >= 3 AS is_over,
         (1 / B365_Over_2_5_Goals) / (1 / B365_Over_2_5_Goals + 1 / B365_Under_2_5_Goals) AS implied_over
  FROM played WHERE (B365_Over_2_5_Goals IS NOT NULL AND NOT isnan(B365_Over_2_5_Goals) AND B365_Over_2_5_Goals > 1) AND (B365_Under_2_5_Goals IS NOT NULL AND NOT isnan(B365_Under_2_5_Goals) AND B365_Under_2_5_Goals > 1)
)
SELECT season_year, CAST(COUNT(*) AS BIGINT) AS matches, CAST(COUNT(CASE WHEN is_over THEN 1 END) AS BIGINT) AS overs,
       COUNT(CASE WHEN is_over THEN 1 END) / COUNT(*) AS over_share, AVG(implied_over) AS mean_implied_over
FROM m GROUP BY season_year
