-- Team names differing only in surrounding white space or case.
WITH n AS (
  SELECT HomeTeam AS name FROM match_records WHERE HomeTeam IS NOT NULL
  UNION ALL SELECT AwayTeam FROM match_records WHERE AwayTeam IS NOT NULL
)
SELECT lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS norm_name, list_sort(list(DISTINCT name)) AS variants,
       CAST(COUNT(*) AS BIGINT) AS rows
FROM n GROUP BY 1 HAVING COUNT(DISTINCT name) >= 2
