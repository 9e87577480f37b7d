-- Rows dated outside 1 August to 31 May of their season.
WITH b AS (
  SELECT Division, Season, Date,
         CASE WHEN regexp_matches(split_part(Season, '-', 1), '^[0-9]{4}$') THEN make_date(CAST(split_part(Season, '-', 1) AS INTEGER), 8, 1) END AS s,
         CASE WHEN regexp_matches(split_part(Season, '-', 2), '^[0-9]{4}$') THEN make_date(CAST(split_part(Season, '-', 2) AS INTEGER), 5, 31) END AS e
  FROM match_records
), g AS (
  SELECT Division, Season, CAST(COUNT(CASE WHEN Date < s THEN 1 END) AS BIGINT) AS before,
         CAST(COUNT(CASE WHEN Date > e THEN 1 END) AS BIGINT) AS after, CAST(COUNT(*) AS BIGINT) AS rows
  FROM b WHERE s IS NOT NULL AND e IS NOT NULL GROUP BY Division, Season
)
SELECT * FROM g WHERE before + after > 0
