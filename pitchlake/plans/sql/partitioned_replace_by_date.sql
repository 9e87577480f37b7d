-- Rows per match date.
SELECT Date, CAST(COUNT(*) AS BIGINT) AS rows FROM match_records GROUP BY Date
