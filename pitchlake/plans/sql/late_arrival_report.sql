-- How late rows land per competition and season.
WITH r AS (
  SELECT Division, Season, epoch_us(LoadedAt - CAST(Date AS TIMESTAMP)) / 86400000000.0 AS late,
         contains(SourceFile, '-redelivery-') AS redelivered
  FROM match_records
)
SELECT Division, Season, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(CASE WHEN late > 30 THEN 1 END) AS BIGINT) AS late_rows,
       MAX(late) AS max_late_days, CAST(COUNT(CASE WHEN redelivered THEN 1 END) AS BIGINT) AS redelivered_rows
FROM r GROUP BY Division, Season
