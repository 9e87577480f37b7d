-- Match rows without kick-off time and odds.
SELECT Date, Season, HomeTeam, AwayTeam, FullTimeHomeTeamGoals, FullTimeAwayTeamGoals, FullTimeResult, HalfTimeHomeTeamGoals, HalfTimeAwayTeamGoals, HomeTeamShots, AwayTeamShots, HomeTeamShotsOnTarget, AwayTeamShotsOnTarget, HomeTeamCorners, AwayTeamCorners, HomeTeamFouls, AwayTeamFouls, HomeTeamYellowCards, AwayTeamYellowCards, HomeTeamRedCards, AwayTeamRedCards, Division, SourceFile, LoadedAt
FROM match_records
