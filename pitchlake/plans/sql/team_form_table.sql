WITH latest AS (
    SELECT * FROM match_records
    WHERE HomeTeam IS NOT NULL AND AwayTeam IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY Division, Date, HomeTeam, AwayTeam ORDER BY LoadedAt DESC) = 1
), played AS (
    SELECT Division, Date, HomeTeam, AwayTeam, FullTimeHomeTeamGoals AS h, FullTimeAwayTeamGoals AS a,
           TRY_CAST(regexp_extract(Season, '^[0-9]{4}') AS INTEGER) AS season_year
    FROM latest
    WHERE FullTimeHomeTeamGoals IS NOT NULL AND FullTimeAwayTeamGoals IS NOT NULL
      AND Division IN (SELECT comp_code FROM competitions WHERE kind = 'league')
), sides AS (
    SELECT Division, season_year, HomeTeam AS Team, Date, CASE WHEN h > a THEN 3 WHEN h = a THEN 1 ELSE 0 END AS p FROM played
    UNION ALL
    SELECT Division, season_year, AwayTeam, Date, CASE WHEN a > h THEN 3 WHEN h = a THEN 1 ELSE 0 END FROM played
)
SELECT Division, season_year, Team, Date,
       CAST(count(*) OVER w AS INTEGER) AS form_matches,
       CAST(sum(p) OVER w AS INTEGER) AS form_points
FROM sides
WINDOW w AS (PARTITION BY Division, season_year, Team ORDER BY Date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
