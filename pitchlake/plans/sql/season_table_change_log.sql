-- The season table rebuilt for the first of every month, each compared with the one before.
WITH months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(LoadedAt)), date_trunc('month', max(LoadedAt)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS DATE) AS refresh_date
  FROM match_records
), sides AS (
  SELECT LoadedAt, Season, HomeTeam AS Team, FullTimeHomeTeamGoals AS goals, FullTimeResult AS result, 'H' AS win, 'A' AS loss FROM match_records
  UNION ALL
  SELECT LoadedAt, Season, AwayTeam, FullTimeAwayTeamGoals, FullTimeResult, 'A', 'H' FROM match_records
), tables AS (
  SELECT refresh_date, Season, Team, CAST(sum(goals) AS BIGINT) AS TotalGoals, count(Team) AS TotalMatch,
         count(CASE WHEN result = win THEN 1 END) AS TotalWins, count(CASE WHEN result = loss THEN 1 END) AS TotalLosses,
         count(CASE WHEN result = 'D' THEN 1 END) AS TotalDraw
  FROM months JOIN sides ON LoadedAt < refresh_date
  GROUP BY ALL
)
SELECT now.refresh_date, now.Season, now.Team, CASE WHEN earlier.refresh_date IS NULL THEN 'new' ELSE 'changed' END AS change,
       now.TotalGoals, now.TotalMatch, now.TotalWins, now.TotalLosses, now.TotalDraw,
       earlier.TotalGoals AS PreviousGoals, earlier.TotalMatch AS PreviousMatch, earlier.TotalWins AS PreviousWins, earlier.TotalLosses AS PreviousLosses, earlier.TotalDraw AS PreviousDraw
FROM tables now
LEFT JOIN tables earlier ON earlier.refresh_date = now.refresh_date - INTERVAL 1 MONTH
  AND earlier.Season = now.Season AND earlier.Team IS NOT DISTINCT FROM now.Team
WHERE earlier.refresh_date IS NULL OR now.TotalGoals IS DISTINCT FROM earlier.TotalGoals OR now.TotalMatch IS DISTINCT FROM earlier.TotalMatch OR now.TotalWins IS DISTINCT FROM earlier.TotalWins OR now.TotalLosses IS DISTINCT FROM earlier.TotalLosses OR now.TotalDraw IS DISTINCT FROM earlier.TotalDraw
