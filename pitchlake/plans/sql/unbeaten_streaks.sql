-- Longest unbeaten and winning runs per team and league season.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY Division, Date, HomeTeam, AwayTeam ORDER BY LoadedAt DESC) AS rn
    FROM match_records
    WHERE HomeTeam IS NOT NULL AND AwayTeam IS NOT NULL
  ) WHERE rn = 1
), cy AS (
  SELECT *, CASE WHEN regexp_matches(Season, '^[0-9]{4}') THEN CAST(substr(Season, 1, 4) AS INTEGER) END AS season_year FROM cur
), played AS (
  SELECT *, CASE WHEN FullTimeHomeTeamGoals > FullTimeAwayTeamGoals THEN 'H'
                 WHEN FullTimeHomeTeamGoals < FullTimeAwayTeamGoals THEN 'A' ELSE 'D' END AS outcome
  FROM cy WHERE FullTimeHomeTeamGoals IS NOT NULL AND FullTimeAwayTeamGoals IS NOT NULL
), league AS (
  SELECT * FROM played WHERE Division IN (SELECT comp_code FROM competitions WHERE kind = 'league')
), sides AS (
  SELECT Division, Date, season_year, 'home' AS side, HomeTeam AS Team, FullTimeHomeTeamGoals AS gf, FullTimeAwayTeamGoals AS ga FROM league
  UNION ALL
  SELECT Division, Date, season_year, 'away' AS side, AwayTeam AS Team, FullTimeAwayTeamGoals AS gf, FullTimeHomeTeamGoals AS ga FROM league
), pts AS (
  SELECT *, CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END AS points FROM sides
), runs AS (
  SELECT Division, season_year, Team, points,
         SUM(CASE WHEN points = 0 THEN 1 ELSE 0 END) OVER w AS lrun,
         SUM(CASE WHEN points <> 3 THEN 1 ELSE 0 END) OVER w AS wrun
  FROM pts
  WINDOW w AS (PARTITION BY Division, season_year, Team ORDER BY Date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), u AS (
  SELECT Division, season_year, Team, lrun, COUNT(CASE WHEN points > 0 THEN 1 END) AS len, COUNT(*) AS n
  FROM runs GROUP BY ALL
), v AS (
  SELECT Division, season_year, Team, wrun, COUNT(CASE WHEN points = 3 THEN 1 END) AS len FROM runs GROUP BY ALL
), uu AS (
  SELECT Division, season_year, Team, CAST(SUM(n) AS BIGINT) AS played, CAST(MAX(len) AS INTEGER) AS longest_unbeaten FROM u GROUP BY ALL
), vv AS (
  SELECT Division, season_year, Team, CAST(MAX(len) AS INTEGER) AS longest_winning FROM v GROUP BY ALL
)
SELECT uu.Division, uu.season_year, uu.Team, played, longest_unbeaten, longest_winning
FROM uu JOIN vv ON uu.Division = vv.Division AND uu.season_year IS NOT DISTINCT FROM vv.season_year AND uu.Team = vv.Team
