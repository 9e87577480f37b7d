-- All-time record of each unordered pair of teams that met.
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
), pairs AS (
  SELECT least(HomeTeam, AwayTeam) AS team_a, greatest(HomeTeam, AwayTeam) AS team_b,
         CASE WHEN HomeTeam <= AwayTeam THEN FullTimeHomeTeamGoals ELSE FullTimeAwayTeamGoals END AS ag,
         CASE WHEN HomeTeam <= AwayTeam THEN FullTimeAwayTeamGoals ELSE FullTimeHomeTeamGoals END AS bg,
         Date
  FROM played
)
SELECT team_a, team_b, CAST(COUNT(*) AS BIGINT) AS matches,
       CAST(COUNT(CASE WHEN ag > bg THEN 1 END) AS BIGINT) AS a_wins,
       CAST(COUNT(CASE WHEN ag < bg THEN 1 END) AS BIGINT) AS b_wins,
       CAST(COUNT(CASE WHEN ag = bg THEN 1 END) AS BIGINT) AS draws,
       CAST(SUM(ag) AS BIGINT) AS a_goals, CAST(SUM(bg) AS BIGINT) AS b_goals, MAX(Date) AS last_date
FROM pairs GROUP BY team_a, team_b
