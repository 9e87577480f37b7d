WITH deliveries AS (
    SELECT DISTINCT ON (Division, Date, HomeTeam, AwayTeam, LoadedAt) *,
           row(Season, Time, FullTimeHomeTeamGoals, FullTimeAwayTeamGoals, FullTimeResult,
           HalfTimeHomeTeamGoals, HalfTimeAwayTeamGoals, HomeTeamShots, AwayTeamShots, HomeTeamShotsOnTarget,
           AwayTeamShotsOnTarget, HomeTeamCorners, AwayTeamCorners, HomeTeamFouls, AwayTeamFouls,
           HomeTeamYellowCards, AwayTeamYellowCards, HomeTeamRedCards, AwayTeamRedCards, B365HomeTeam,
           B365Draw, B365AwayTeam, B365_Over_2_5_Goals, B365_Under_2_5_Goals, MarketMaxHomeTeam,
           MarketMaxDraw, MarketMaxAwayTeam, MarketAvgHomeTeam, MarketAvgDraw, MarketAvgAwayTeam,
           MarketMaxOver2_5Goals, MarketMaxUnder2_5Goals, MarketAvgOver2_5Goals, MarketAvgUnder2_5Goals) AS content
    FROM match_records
), compared AS (
    SELECT *, lag(content) OVER k AS before, row_number() OVER k AS delivery
    FROM deliveries
    WINDOW k AS (PARTITION BY Division, Date, HomeTeam, AwayTeam ORDER BY LoadedAt)
), starts AS (
    SELECT * FROM compared WHERE delivery = 1 OR content IS DISTINCT FROM before
)
SELECT Division,
           Date, Season, Time, HomeTeam, AwayTeam,
           FullTimeHomeTeamGoals, FullTimeAwayTeamGoals, FullTimeResult, HalfTimeHomeTeamGoals, HalfTimeAwayTeamGoals,
           HomeTeamShots, AwayTeamShots, HomeTeamShotsOnTarget, AwayTeamShotsOnTarget, HomeTeamCorners,
           AwayTeamCorners, HomeTeamFouls, AwayTeamFouls, HomeTeamYellowCards, AwayTeamYellowCards,
           HomeTeamRedCards, AwayTeamRedCards, B365HomeTeam, B365Draw, B365AwayTeam,
           B365_Over_2_5_Goals, B365_Under_2_5_Goals, MarketMaxHomeTeam, MarketMaxDraw, MarketMaxAwayTeam,
           MarketAvgHomeTeam, MarketAvgDraw, MarketAvgAwayTeam, MarketMaxOver2_5Goals, MarketMaxUnder2_5Goals,
           MarketAvgOver2_5Goals, MarketAvgUnder2_5Goals,
       CAST(row_number() OVER k AS INTEGER) AS version,
       LoadedAt AS valid_from,
       lead(LoadedAt) OVER k AS valid_to
FROM starts
WINDOW k AS (PARTITION BY Division, Date, HomeTeam, AwayTeam ORDER BY LoadedAt)
