-- Missing statistics become -1.
SELECT Date, Season, HomeTeam, AwayTeam, FullTimeHomeTeamGoals, FullTimeAwayTeamGoals, FullTimeResult, HalfTimeHomeTeamGoals, HalfTimeAwayTeamGoals, COALESCE(HomeTeamShots, -1) AS HomeTeamShots, COALESCE(AwayTeamShots, -1) AS AwayTeamShots, COALESCE(HomeTeamShotsOnTarget, -1) AS HomeTeamShotsOnTarget, COALESCE(AwayTeamShotsOnTarget, -1) AS AwayTeamShotsOnTarget, COALESCE(HomeTeamCorners, -1) AS HomeTeamCorners, COALESCE(AwayTeamCorners, -1) AS AwayTeamCorners, COALESCE(HomeTeamFouls, -1) AS HomeTeamFouls, COALESCE(AwayTeamFouls, -1) AS AwayTeamFouls, COALESCE(HomeTeamYellowCards, -1) AS HomeTeamYellowCards, COALESCE(AwayTeamYellowCards, -1) AS AwayTeamYellowCards, COALESCE(HomeTeamRedCards, -1) AS HomeTeamRedCards, COALESCE(AwayTeamRedCards, -1) AS AwayTeamRedCards, Division, SourceFile, LoadedAt
FROM match_records
