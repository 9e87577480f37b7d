-- Statistics equal to -1 become NULL.
SELECT Date, Season, HomeTeam, AwayTeam, FullTimeHomeTeamGoals, FullTimeAwayTeamGoals, FullTimeResult, HalfTimeHomeTeamGoals, HalfTimeAwayTeamGoals, NULLIF(HomeTeamShots, -1) AS HomeTeamShots, NULLIF(AwayTeamShots, -1) AS AwayTeamShots, NULLIF(HomeTeamShotsOnTarget, -1) AS HomeTeamShotsOnTarget, NULLIF(AwayTeamShotsOnTarget, -1) AS AwayTeamShotsOnTarget, NULLIF(HomeTeamCorners, -1) AS HomeTeamCorners, NULLIF(AwayTeamCorners, -1) AS AwayTeamCorners, NULLIF(HomeTeamFouls, -1) AS HomeTeamFouls, NULLIF(AwayTeamFouls, -1) AS AwayTeamFouls, NULLIF(HomeTeamYellowCards, -1) AS HomeTeamYellowCards, NULLIF(AwayTeamYellowCards, -1) AS AwayTeamYellowCards, NULLIF(HomeTeamRedCards, -1) AS HomeTeamRedCards, NULLIF(AwayTeamRedCards, -1) AS AwayTeamRedCards, Division, SourceFile, LoadedAt
FROM match_records
