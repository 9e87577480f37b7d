-- Groups of two or more fully equal match rows.
SELECT Division, Date, HomeTeam, AwayTeam, SourceFile, LoadedAt, CAST(COUNT(*) AS BIGINT) AS copies
FROM match_records GROUP BY Date, Season, Time, HomeTeam, AwayTeam, FullTimeHomeTeamGoals, FullTimeAwayTeamGoals, FullTimeResult, HalfTimeHomeTeamGoals, HalfTimeAwayTeamGoals, HomeTeamShots, AwayTeamShots, HomeTeamShotsOnTarget, AwayTeamShotsOnTarget, HomeTeamCorners, AwayTeamCorners, HomeTeamFouls, AwayTeamFouls, HomeTeamYellowCards, AwayTeamYellowCards, HomeTeamRedCards, AwayTeamRedCards, B365HomeTeam, B365Draw, B365AwayTeam, B365_Over_2_5_Goals, B365_Under_2_5_Goals, MarketMaxHomeTeam, MarketMaxDraw, MarketMaxAwayTeam, MarketAvgHomeTeam, MarketAvgDraw, MarketAvgAwayTeam, MarketMaxOver2_5Goals, MarketMaxUnder2_5Goals, MarketAvgOver2_5Goals, MarketAvgUnder2_5Goals, Division, SourceFile, LoadedAt HAVING COUNT(*) > 1
