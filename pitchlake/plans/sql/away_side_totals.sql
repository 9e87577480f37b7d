-- Away side totals per season and away team; 'A' is an away win, 'H' an away loss.
SELECT Season, AwayTeam AS Team,
       CAST(SUM(FullTimeAwayTeamGoals) AS BIGINT) AS TotalGoals,
       CAST(COUNT(AwayTeam) AS BIGINT) AS TotalMatch,
       CAST(COUNT(CASE WHEN FullTimeResult = 'A' THEN 1 END) AS BIGINT) AS TotalWins,
       CAST(COUNT(CASE WHEN FullTimeResult = 'H' THEN 1 END) AS BIGINT) AS TotalLosses,
       CAST(COUNT(CASE WHEN FullTimeResult = 'D' THEN 1 END) AS BIGINT) AS TotalDraw,
       CAST(SUM(NULLIF(AwayTeamShots, -1)) AS BIGINT) AS TotalTeamShot,
       CAST(SUM(NULLIF(AwayTeamShotsOnTarget, -1)) AS BIGINT) AS TotalShotOnTarget,
       CAST(SUM(NULLIF(AwayTeamCorners, -1)) AS BIGINT) AS TotalCorners,
       CAST(SUM(NULLIF(AwayTeamFouls, -1)) AS BIGINT) AS TotalFouls,
       CAST(SUM(NULLIF(AwayTeamYellowCards, -1)) AS BIGINT) AS TotalYellowCard,
       CAST(SUM(NULLIF(AwayTeamRedCards, -1)) AS BIGINT) AS TotalRedCard
FROM match_records
GROUP BY Season, AwayTeam
