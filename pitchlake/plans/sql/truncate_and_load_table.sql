-- The second load: rows from 2010 on, six columns.
SELECT Date, Division, HomeTeam, AwayTeam, FullTimeHomeTeamGoals, FullTimeAwayTeamGoals FROM match_records WHERE Date >= DATE '2010-01-01'
