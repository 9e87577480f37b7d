-- One home row and one away row per match row.
SELECT Division, Date, Season, LoadedAt, 'home' AS side, HomeTeam AS Team, FullTimeHomeTeamGoals AS goals,
       CASE WHEN FullTimeResult = 'H' THEN 1 ELSE 0 END AS win,
       CASE WHEN FullTimeResult = 'A' THEN 1 ELSE 0 END AS loss,
       CASE WHEN FullTimeResult = 'D' THEN 1 ELSE 0 END AS draw,
       NULLIF(HomeTeamShots, -1) AS shots, NULLIF(HomeTeamShotsOnTarget, -1) AS shots_on_target,
       NULLIF(HomeTeamCorners, -1) AS corners, NULLIF(HomeTeamFouls, -1) AS fouls,
       NULLIF(HomeTeamYellowCards, -1) AS yellow_cards, NULLIF(HomeTeamRedCards, -1) AS red_cards
FROM match_records
UNION ALL
SELECT Division, Date, Season, LoadedAt, 'away' AS side, AwayTeam AS Team, FullTimeAwayTeamGoals AS goals,
       CASE WHEN FullTimeResult = 'A' THEN 1 ELSE 0 END AS win,
       CASE WHEN FullTimeResult = 'H' THEN 1 ELSE 0 END AS loss,
       CASE WHEN FullTimeResult = 'D' THEN 1 ELSE 0 END AS draw,
       NULLIF(AwayTeamShots, -1) AS shots, NULLIF(AwayTeamShotsOnTarget, -1) AS shots_on_target,
       NULLIF(AwayTeamCorners, -1) AS corners, NULLIF(AwayTeamFouls, -1) AS fouls,
       NULLIF(AwayTeamYellowCards, -1) AS yellow_cards, NULLIF(AwayTeamRedCards, -1) AS red_cards
FROM match_records
