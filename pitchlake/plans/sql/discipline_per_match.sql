-- Fouls and cards per recorded match per team and season label.
WITH s AS (
  SELECT Season, HomeTeam AS Team, NULLIF(HomeTeamFouls, -1) AS fouls,
         NULLIF(HomeTeamYellowCards, -1) AS yellow, NULLIF(HomeTeamRedCards, -1) AS red
  FROM match_records
  UNION ALL
  SELECT Season, AwayTeam, NULLIF(AwayTeamFouls, -1), NULLIF(AwayTeamYellowCards, -1), NULLIF(AwayTeamRedCards, -1)
  FROM match_records
)
SELECT Team, Season, CAST(COUNT(fouls) AS BIGINT) AS fouls_recorded, AVG(fouls) AS fouls_per_match,
       CAST(COUNT(yellow) AS BIGINT) AS yellow_recorded, AVG(yellow) AS yellow_cards_per_match,
       CAST(COUNT(red) AS BIGINT) AS red_recorded, AVG(red) AS red_cards_per_match
FROM s GROUP BY Team, Season
