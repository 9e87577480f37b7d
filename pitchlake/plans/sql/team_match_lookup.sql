-- All rows of the two teams found on most sides of match rows.
WITH busiest AS (
  SELECT team FROM (SELECT HomeTeam AS team FROM match_records UNION ALL SELECT AwayTeam FROM match_records)
  WHERE team IS NOT NULL GROUP BY team ORDER BY count(*) DESC, team LIMIT 2
)
SELECT * FROM match_records WHERE HomeTeam IN (SELECT team FROM busiest) OR AwayTeam IN (SELECT team FROM busiest)
