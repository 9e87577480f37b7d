-- Missing half-time goals become 0.
SELECT Date, Season, HomeTeam, AwayTeam, FullTimeHomeTeamGoals, FullTimeAwayTeamGoals, FullTimeResult, COALESCE(HalfTimeHomeTeamGoals, 0) AS HalfTimeHomeTeamGoals, COALESCE(HalfTimeAwayTeamGoals, 0) AS HalfTimeAwayTeamGoals, HomeTeamShots, AwayTeamShots, HomeTeamShotsOnTarget, AwayTeamShotsOnTarget, HomeTeamCorners, AwayTeamCorners, HomeTeamFouls, AwayTeamFouls, HomeTeamYellowCards, AwayTeamYellowCards, HomeTeamRedCards, AwayTeamRedCards, Division, SourceFile, LoadedAt
FROM match_records
