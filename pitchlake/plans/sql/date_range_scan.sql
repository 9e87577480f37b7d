-- Rows dated 1 March to 31 May 2020.
SELECT Date, Season, Time, HomeTeam, AwayTeam, FullTimeHomeTeamGoals, FullTimeAwayTeamGoals, FullTimeResult, HalfTimeHomeTeamGoals, HalfTimeAwayTeamGoals, HomeTeamShots, AwayTeamShots, HomeTeamShotsOnTarget, AwayTeamShotsOnTarget, HomeTeamCorners, AwayTeamCorners, HomeTeamFouls, AwayTeamFouls, HomeTeamYellowCards, AwayTeamYellowCards, HomeTeamRedCards, AwayTeamRedCards, B365HomeTeam, B365Draw, B365AwayTeam, B365_Over_2_5_Goals, B365_Under_2_5_Goals, MarketMaxHomeTeam, MarketMaxDraw, MarketMaxAwayTeam, MarketAvgHomeTeam, MarketAvgDraw, MarketAvgAwayTeam, MarketMaxOver2_5Goals, MarketMaxUnder2_5Goals, MarketAvgOver2_5Goals, MarketAvgUnder2_5Goals, Division, SourceFile, LoadedAt FROM match_records WHERE Date BETWEEN DATE '2020-03-01' AND DATE '2020-05-31'
