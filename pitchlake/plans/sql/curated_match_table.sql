-- One row per real match: unified names, latest delivery, cleaned values.
WITH sides AS (
  SELECT trim(HomeTeam) AS spelling FROM match_records UNION ALL SELECT trim(AwayTeam) FROM match_records
), counts AS (
  SELECT lower(spelling) AS team, spelling, count(*) AS n FROM sides WHERE spelling IS NOT NULL GROUP BY ALL
), names AS (
  SELECT team, spelling FROM counts QUALIFY row_number() OVER (PARTITION BY team ORDER BY n DESC, spelling) = 1
), latest AS (
  SELECT m.*, h.spelling AS home, a.spelling AS away
  FROM match_records m
  JOIN names h ON h.team = lower(trim(m.HomeTeam)) AND h.spelling <> ''
  JOIN names a ON a.team = lower(trim(m.AwayTeam)) AND a.spelling <> ''
  QUALIFY row_number() OVER (PARTITION BY Division, Date, home, away ORDER BY LoadedAt DESC, HomeTeam, AwayTeam) = 1
)
SELECT Date,
       CASE WHEN regexp_matches(Season, '^[0-9]{4}')
            THEN format('{:04d}-{:04d}', CAST(Season[1:4] AS INTEGER), CAST(Season[1:4] AS INTEGER) + 1) END AS Season,
       Time, home AS HomeTeam, away AS AwayTeam, FullTimeHomeTeamGoals, FullTimeAwayTeamGoals,
       CASE WHEN FullTimeHomeTeamGoals > FullTimeAwayTeamGoals THEN 'H'
            WHEN FullTimeHomeTeamGoals < FullTimeAwayTeamGoals THEN 'A'
            WHEN FullTimeHomeTeamGoals = FullTimeAwayTeamGoals THEN 'D' END AS FullTimeResult,
       HalfTimeHomeTeamGoals, HalfTimeAwayTeamGoals,
       NULLIF(HomeTeamShots, -1) AS HomeTeamShots,
       NULLIF(AwayTeamShots, -1) AS AwayTeamShots,
       NULLIF(HomeTeamShotsOnTarget, -1) AS HomeTeamShotsOnTarget,
       NULLIF(AwayTeamShotsOnTarget, -1) AS AwayTeamShotsOnTarget,
       NULLIF(HomeTeamCorners, -1) AS HomeTeamCorners,
       NULLIF(AwayTeamCorners, -1) AS AwayTeamCorners,
       NULLIF(HomeTeamFouls, -1) AS HomeTeamFouls,
       NULLIF(AwayTeamFouls, -1) AS AwayTeamFouls,
       NULLIF(HomeTeamYellowCards, -1) AS HomeTeamYellowCards,
       NULLIF(AwayTeamYellowCards, -1) AS AwayTeamYellowCards,
       NULLIF(HomeTeamRedCards, -1) AS HomeTeamRedCards,
       NULLIF(AwayTeamRedCards, -1) AS AwayTeamRedCards,
       CASE WHEN NOT isnan(B365HomeTeam) THEN B365HomeTeam END AS B365HomeTeam,
       CASE WHEN NOT isnan(B365Draw) THEN B365Draw END AS B365Draw,
       CASE WHEN NOT isnan(B365AwayTeam) THEN B365AwayTeam END AS B365AwayTeam,
       CASE WHEN NOT isnan(B365_Over_2_5_Goals) THEN B365_Over_2_5_Goals END AS B365_Over_2_5_Goals,
       CASE WHEN NOT isnan(B365_Under_2_5_Goals) THEN B365_Under_2_5_Goals END AS B365_Under_2_5_Goals,
       CASE WHEN NOT isnan(MarketMaxHomeTeam) THEN MarketMaxHomeTeam END AS MarketMaxHomeTeam,
       CASE WHEN NOT isnan(MarketMaxDraw) THEN MarketMaxDraw END AS MarketMaxDraw,
       CASE WHEN NOT isnan(MarketMaxAwayTeam) THEN MarketMaxAwayTeam END AS MarketMaxAwayTeam,
       CASE WHEN NOT isnan(MarketAvgHomeTeam) THEN MarketAvgHomeTeam END AS MarketAvgHomeTeam,
       CASE WHEN NOT isnan(MarketAvgDraw) THEN MarketAvgDraw END AS MarketAvgDraw,
       CASE WHEN NOT isnan(MarketAvgAwayTeam) THEN MarketAvgAwayTeam END AS MarketAvgAwayTeam,
       CASE WHEN NOT isnan(MarketMaxOver2_5Goals) THEN MarketMaxOver2_5Goals END AS MarketMaxOver2_5Goals,
       CASE WHEN NOT isnan(MarketMaxUnder2_5Goals) THEN MarketMaxUnder2_5Goals END AS MarketMaxUnder2_5Goals,
       CASE WHEN NOT isnan(MarketAvgOver2_5Goals) THEN MarketAvgOver2_5Goals END AS MarketAvgOver2_5Goals,
       CASE WHEN NOT isnan(MarketAvgUnder2_5Goals) THEN MarketAvgUnder2_5Goals END AS MarketAvgUnder2_5Goals,
       Division, SourceFile, LoadedAt
FROM latest
