-- Home side totals per season and home team, from the stored two-sided rows.
SELECT Season, HomeTeam AS Team,
       CAST(SUM(FullTimeHomeTeamGoals) AS BIGINT) AS TotalGoals,
       CAST(COUNT(HomeTeam) AS BIGINT) AS TotalMatch,
       CAST(COUNT(CASE WHEN FullTimeResult = 'H' THEN 1 END) AS BIGINT) AS TotalWins,
       CAST(COUNT(CASE WHEN FullTimeResult = 'A' THEN 1 END) AS BIGINT) AS TotalLosses,
       CAST(COUNT(CASE WHEN FullTimeResult = 'D' THEN 1 END) AS BIGINT) AS TotalDraw,
       CAST(SUM(NULLIF(HomeTeamShots, -1)) AS BIGINT) AS TotalTeamShot,
       CAST(SUM(NULLIF(HomeTeamShotsOnTarget, -1)) AS BIGINT) AS TotalShotOnTarget,
       CAST(SUM(NULLIF(HomeTeamCorners, -1)) AS BIGINT) AS TotalCorners,
       CAST(SUM(NULLIF(HomeTeamFouls, -1)) AS BIGINT) AS TotalFouls,
       CAST(SUM(NULLIF(HomeTeamYellowCards, -1)) AS BIGINT) AS TotalYellowCard,
       CAST(SUM(NULLIF(HomeTeamRedCards, -1)) AS BIGINT) AS TotalRedCard
FROM match_records
GROUP BY Season, HomeTeam
