-- Matches delivered at two or more load times and the columns that changed.
WITH d AS (
  SELECT DISTINCT * FROM match_records
), k AS (
  SELECT Division, Date, HomeTeam, AwayTeam, CAST(COUNT(DISTINCT LoadedAt) AS BIGINT) AS deliveries,
         MIN(LoadedAt) AS first_loaded, MAX(LoadedAt) AS last_loaded
  FROM d GROUP BY Division, Date, HomeTeam, AwayTeam HAVING COUNT(DISTINCT LoadedAt) >= 2
)
SELECT k.Division, k.Date, k.HomeTeam, k.AwayTeam, k.deliveries, k.first_loaded, k.last_loaded,
       list_sort(list_filter([
         CASE WHEN f.Season IS DISTINCT FROM l.Season THEN 'Season' END,
         CASE WHEN f.Time IS DISTINCT FROM l.Time THEN 'Time' END,
         CASE WHEN f.FullTimeHomeTeamGoals IS DISTINCT FROM l.FullTimeHomeTeamGoals THEN 'FullTimeHomeTeamGoals' END,
         CASE WHEN f.FullTimeAwayTeamGoals IS DISTINCT FROM l.FullTimeAwayTeamGoals THEN 'FullTimeAwayTeamGoals' END,
         CASE WHEN f.FullTimeResult IS DISTINCT FROM l.FullTimeResult THEN 'FullTimeResult' END,
         CASE WHEN f.HalfTimeHomeTeamGoals IS DISTINCT FROM l.HalfTimeHomeTeamGoals THEN 'HalfTimeHomeTeamGoals' END,
         CASE WHEN f.HalfTimeAwayTeamGoals IS DISTINCT FROM l.HalfTimeAwayTeamGoals THEN 'HalfTimeAwayTeamGoals' END,
         CASE WHEN f.HomeTeamShots IS DISTINCT FROM l.HomeTeamShots THEN 'HomeTeamShots' END,
         CASE WHEN f.AwayTeamShots IS DISTINCT FROM l.AwayTeamShots THEN 'AwayTeamShots' END,
         CASE WHEN f.HomeTeamShotsOnTarget IS DISTINCT FROM l.HomeTeamShotsOnTarget THEN 'HomeTeamShotsOnTarget' END,
         CASE WHEN f.AwayTeamShotsOnTarget IS DISTINCT FROM l.AwayTeamShotsOnTarget THEN 'AwayTeamShotsOnTarget' END,
         CASE WHEN f.HomeTeamCorners IS DISTINCT FROM l.HomeTeamCorners THEN 'HomeTeamCorners' END,
         CASE WHEN f.AwayTeamCorners IS DISTINCT FROM l.AwayTeamCorners THEN 'AwayTeamCorners' END,
         CASE WHEN f.HomeTeamFouls IS DISTINCT FROM l.HomeTeamFouls THEN 'HomeTeamFouls' END,
         CASE WHEN f.AwayTeamFouls IS DISTINCT FROM l.AwayTeamFouls THEN 'AwayTeamFouls' END,
         CASE WHEN f.HomeTeamYellowCards IS DISTINCT FROM l.HomeTeamYellowCards THEN 'HomeTeamYellowCards' END,
         CASE WHEN f.AwayTeamYellowCards IS DISTINCT FROM l.AwayTeamYellowCards THEN 'AwayTeamYellowCards' END,
         CASE WHEN f.HomeTeamRedCards IS DISTINCT FROM l.HomeTeamRedCards THEN 'HomeTeamRedCards' END,
         CASE WHEN f.AwayTeamRedCards IS DISTINCT FROM l.AwayTeamRedCards THEN 'AwayTeamRedCards' END,
         CASE WHEN f.B365HomeTeam IS DISTINCT FROM l.B365HomeTeam THEN 'B365HomeTeam' END,
         CASE WHEN f.B365Draw IS DISTINCT FROM l.B365Draw THEN 'B365Draw' END,
         CASE WHEN f.B365AwayTeam IS DISTINCT FROM l.B365AwayTeam THEN 'B365AwayTeam' END,
         CASE WHEN f.B365_Over_2_5_Goals IS DISTINCT FROM l.B365_Over_2_5_Goals THEN 'B365_Over_2_5_Goals' END,
         CASE WHEN f.B365_Under_2_5_Goals IS DISTINCT FROM l.B365_Under_2_5_Goals THEN 'B365_Under_2_5_Goals' END,
         CASE WHEN f.MarketMaxHomeTeam IS DISTINCT FROM l.MarketMaxHomeTeam THEN 'MarketMaxHomeTeam' END,
         CASE WHEN f.MarketMaxDraw IS DISTINCT FROM l.MarketMaxDraw THEN 'MarketMaxDraw' END,
         CASE WHEN f.MarketMaxAwayTeam IS DISTINCT FROM l.MarketMaxAwayTeam THEN 'MarketMaxAwayTeam' END,
         CASE WHEN f.MarketAvgHomeTeam IS DISTINCT FROM l.MarketAvgHomeTeam THEN 'MarketAvgHomeTeam' END,
         CASE WHEN f.MarketAvgDraw IS DISTINCT FROM l.MarketAvgDraw THEN 'MarketAvgDraw' END,
         CASE WHEN f.MarketAvgAwayTeam IS DISTINCT FROM l.MarketAvgAwayTeam THEN 'MarketAvgAwayTeam' END,
         CASE WHEN f.MarketMaxOver2_5Goals IS DISTINCT FROM l.MarketMaxOver2_5Goals THEN 'MarketMaxOver2_5Goals' END,
         CASE WHEN f.MarketMaxUnder2_5Goals IS DISTINCT FROM l.MarketMaxUnder2_5Goals THEN 'MarketMaxUnder2_5Goals' END,
         CASE WHEN f.MarketAvgOver2_5Goals IS DISTINCT FROM l.MarketAvgOver2_5Goals THEN 'MarketAvgOver2_5Goals' END,
         CASE WHEN f.MarketAvgUnder2_5Goals IS DISTINCT FROM l.MarketAvgUnder2_5Goals THEN 'MarketAvgUnder2_5Goals' END
       ], lambda x: x IS NOT NULL)) AS changed_columns
FROM k
JOIN d f ON f.Division IS NOT DISTINCT FROM k.Division AND f.Date IS NOT DISTINCT FROM k.Date AND f.HomeTeam IS NOT DISTINCT FROM k.HomeTeam AND f.AwayTeam IS NOT DISTINCT FROM k.AwayTeam AND f.LoadedAt = k.first_loaded
JOIN d l ON l.Division IS NOT DISTINCT FROM k.Division AND l.Date IS NOT DISTINCT FROM k.Date AND l.HomeTeam IS NOT DISTINCT FROM k.HomeTeam AND l.AwayTeam IS NOT DISTINCT FROM k.AwayTeam AND l.LoadedAt = k.last_loaded
