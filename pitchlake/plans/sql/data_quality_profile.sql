-- NULLs, sentinels and NaNs per season label and statistic or odds column.
SELECT Season, 'HomeTeamShots' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(HomeTeamShots) AS BIGINT) AS nulls, CAST(COUNT(CASE WHEN HomeTeamShots = -1 THEN 1 END) AS BIGINT) AS sentinels, CAST(0 AS BIGINT) AS nans FROM match_records GROUP BY Season
UNION ALL
SELECT Season, 'AwayTeamShots' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(AwayTeamShots) AS BIGINT) AS nulls, CAST(COUNT(CASE WHEN AwayTeamShots = -1 THEN 1 END) AS BIGINT) AS sentinels, CAST(0 AS BIGINT) AS nans FROM match_records GROUP BY Season
UNION ALL
SELECT Season, 'HomeTeamShotsOnTarget' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(HomeTeamShotsOnTarget) AS BIGINT) AS nulls, CAST(COUNT(CASE WHEN HomeTeamShotsOnTarget = -1 THEN 1 END) AS BIGINT) AS sentinels, CAST(0 AS BIGINT) AS nans FROM match_records GROUP BY Season
UNION ALL
SELECT Season, 'AwayTeamShotsOnTarget' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(AwayTeamShotsOnTarget) AS BIGINT) AS nulls, CAST(COUNT(CASE WHEN AwayTeamShotsOnTarget = -1 THEN 1 END) AS BIGINT) AS sentinels, CAST(0 AS BIGINT) AS nans FROM match_records GROUP BY Season
UNION ALL
SELECT Season, 'HomeTeamCorners' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(HomeTeamCorners) AS BIGINT) AS nulls, CAST(COUNT(CASE WHEN HomeTeamCorners = -1 THEN 1 END) AS BIGINT) AS sentinels, CAST(0 AS BIGINT) AS nans FROM match_records GROUP BY Season
UNION ALL
SELECT Season, 'AwayTeamCorners' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(AwayTeamCorners) AS BIGINT) AS nulls, CAST(COUNT(CASE WHEN AwayTeamCorners = -1 THEN 1 END) AS BIGINT) AS sentinels, CAST(0 AS BIGINT) AS nans FROM match_records GROUP BY Season
UNION ALL
SELECT Season, 'HomeTeamFouls' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(HomeTeamFouls) AS BIGINT) AS nulls, CAST(COUNT(CASE WHEN HomeTeamFouls = -1 THEN 1 END) AS BIGINT) AS sentinels, CAST(0 AS BIGINT) AS nans FROM match_records GROUP BY Season
UNION ALL
SELECT Season, 'AwayTeamFouls' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(AwayTeamFouls) AS BIGINT) AS nulls, CAST(COUNT(CASE WHEN AwayTeamFouls = -1 THEN 1 END) AS BIGINT) AS sentinels, CAST(0 AS BIGINT) AS nans FROM match_records GROUP BY Season
UNION ALL
SELECT Season, 'HomeTeamYellowCards' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(HomeTeamYellowCards) AS BIGINT) AS nulls, CAST(COUNT(CASE WHEN HomeTeamYellowCards = -1 THEN 1 END) AS BIGINT) AS sentinels, CAST(0 AS BIGINT) AS nans FROM match_records GROUP BY Season
UNION ALL
SELECT Season, 'AwayTeamYellowCards' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(AwayTeamYellowCards) AS BIGINT) AS nulls, CAST(COUNT(CASE WHEN AwayTeamYellowCards = -1 THEN 1 END) AS BIGINT) AS sentinels, CAST(0 AS BIGINT) AS nans FROM match_records GROUP BY Season
UNION ALL
SELECT Season, 'HomeTeamRedCards' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(HomeTeamRedCards) AS BIGINT) AS nulls, CAST(COUNT(CASE WHEN HomeTeamRedCards = -1 THEN 1 END) AS BIGINT) AS sentinels, CAST(0 AS BIGINT) AS nans FROM match_records GROUP BY Season
UNION ALL
SELECT Season, 'AwayTeamRedCards' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(AwayTeamRedCards) AS BIGINT) AS nulls, CAST(COUNT(CASE WHEN AwayTeamRedCards = -1 THEN 1 END) AS BIGINT) AS sentinels, CAST(0 AS BIGINT) AS nans FROM match_records GROUP BY Season
UNION ALL
SELECT Season, 'B365HomeTeam' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(B365HomeTeam) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS sentinels, CAST(COUNT(CASE WHEN isnan(B365HomeTeam) THEN 1 END) AS BIGINT) AS nans FROM match_records GROUP BY Season
UNION ALL
SELECT Season, 'B365Draw' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(B365Draw) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS sentinels, CAST(COUNT(CASE WHEN isnan(B365Draw) THEN 1 END) AS BIGINT) AS nans FROM match_records GROUP BY Season
UNION ALL
SELECT Season, 'B365AwayTeam' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(B365AwayTeam) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS sentinels, CAST(COUNT(CASE WHEN isnan(B365AwayTeam) THEN 1 END) AS BIGINT) AS nans FROM match_records GROUP BY Season
UNION ALL
SELECT Season, 'B365_Over_2_5_Goals' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(B365_Over_2_5_Goals) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS sentinels, CAST(COUNT(CASE WHEN isnan(B365_Over_2_5_Goals) THEN 1 END) AS BIGINT) AS nans FROM match_records GROUP BY Season
UNION ALL
SELECT Season, 'B365_Under_2_5_Goals' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(B365_Under_2_5_Goals) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS sentinels, CAST(COUNT(CASE WHEN isnan(B365_Under_2_5_Goals) THEN 1 END) AS BIGINT) AS nans FROM match_records GROUP BY Season
UNION ALL
SELECT Season, 'MarketMaxHomeTeam' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(MarketMaxHomeTeam) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS sentinels, CAST(COUNT(CASE WHEN isnan(MarketMaxHomeTeam) THEN 1 END) AS BIGINT) AS nans FROM match_records GROUP BY Season
UNION ALL
SELECT Season, 'MarketMaxDraw' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(MarketMaxDraw) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS sentinels, CAST(COUNT(CASE WHEN isnan(MarketMaxDraw) THEN 1 END) AS BIGINT) AS nans FROM match_records GROUP BY Season
UNION ALL
SELECT Season, 'MarketMaxAwayTeam' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(MarketMaxAwayTeam) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS sentinels, CAST(COUNT(CASE WHEN isnan(MarketMaxAwayTeam) THEN 1 END) AS BIGINT) AS nans FROM match_records GROUP BY Season
UNION ALL
SELECT Season, 'MarketAvgHomeTeam' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(MarketAvgHomeTeam) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS sentinels, CAST(COUNT(CASE WHEN isnan(MarketAvgHomeTeam) THEN 1 END) AS BIGINT) AS nans FROM match_records GROUP BY Season
UNION ALL
SELECT Season, 'MarketAvgDraw' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(MarketAvgDraw) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS sentinels, CAST(COUNT(CASE WHEN isnan(MarketAvgDraw) THEN 1 END) AS BIGINT) AS nans FROM match_records GROUP BY Season
UNION ALL
SELECT Season, 'MarketAvgAwayTeam' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(MarketAvgAwayTeam) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS sentinels, CAST(COUNT(CASE WHEN isnan(MarketAvgAwayTeam) THEN 1 END) AS BIGINT) AS nans FROM match_records GROUP BY Season
UNION ALL
SELECT Season, 'MarketMaxOver2_5Goals' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(MarketMaxOver2_5Goals) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS sentinels, CAST(COUNT(CASE WHEN isnan(MarketMaxOver2_5Goals) THEN 1 END) AS BIGINT) AS nans FROM match_records GROUP BY Season
UNION ALL
SELECT Season, 'MarketMaxUnder2_5Goals' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(MarketMaxUnder2_5Goals) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS sentinels, CAST(COUNT(CASE WHEN isnan(MarketMaxUnder2_5Goals) THEN 1 END) AS BIGINT) AS nans FROM match_records GROUP BY Season
UNION ALL
SELECT Season, 'MarketAvgOver2_5Goals' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(MarketAvgOver2_5Goals) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS sentinels, CAST(COUNT(CASE WHEN isnan(MarketAvgOver2_5Goals) THEN 1 END) AS BIGINT) AS nans FROM match_records GROUP BY Season
UNION ALL
SELECT Season, 'MarketAvgUnder2_5Goals' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(MarketAvgUnder2_5Goals) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS sentinels, CAST(COUNT(CASE WHEN isnan(MarketAvgUnder2_5Goals) THEN 1 END) AS BIGINT) AS nans FROM match_records GROUP BY Season
