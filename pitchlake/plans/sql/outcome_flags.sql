-- Exact result-code flags per match row.
SELECT Division, Date, HomeTeam, AwayTeam, LoadedAt, FullTimeResult,
       CASE WHEN FullTimeResult = 'H' THEN 1 ELSE 0 END AS is_h,
       CASE WHEN FullTimeResult = 'A' THEN 1 ELSE 0 END AS is_a,
       CASE WHEN FullTimeResult = 'D' THEN 1 ELSE 0 END AS is_d
FROM match_records
