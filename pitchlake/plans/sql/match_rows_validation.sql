-- Rows breaking at least one consistency rule, with the sorted rule names.
WITH r AS (
  SELECT Division, Date, HomeTeam, AwayTeam, SourceFile, LoadedAt, list_sort(list_filter([
    CASE WHEN HomeTeam IS NULL OR AwayTeam IS NULL THEN 'team_null' END,
    CASE WHEN HomeTeam = AwayTeam THEN 'same_team' END,
    CASE WHEN FullTimeHomeTeamGoals IS NOT NULL AND FullTimeAwayTeamGoals IS NOT NULL
              AND (FullTimeResult IS NULL OR FullTimeResult NOT IN ('H', 'A', 'D')) THEN 'result_code' END,
    CASE WHEN FullTimeHomeTeamGoals IS NOT NULL AND FullTimeAwayTeamGoals IS NOT NULL
              AND FullTimeResult IN ('H', 'A', 'D')
              AND FullTimeResult <> CASE WHEN FullTimeHomeTeamGoals > FullTimeAwayTeamGoals THEN 'H'
                                         WHEN FullTimeHomeTeamGoals < FullTimeAwayTeamGoals THEN 'A' ELSE 'D' END
         THEN 'result_score' END,
    CASE WHEN COALESCE(HalfTimeHomeTeamGoals > FullTimeHomeTeamGoals, false)
              OR COALESCE(HalfTimeAwayTeamGoals > FullTimeAwayTeamGoals, false) THEN 'halftime_above' END,
    CASE WHEN NOT COALESCE(regexp_full_match(Season, '[0-9]{4}-[0-9]{4}')
              AND TRY_CAST(substr(Season, 6, 4) AS INTEGER) = TRY_CAST(substr(Season, 1, 4) AS INTEGER) + 1, false)
         THEN 'season_label' END,
    CASE WHEN COALESCE(HomeTeamShots < -1 OR AwayTeamShots < -1 OR HomeTeamShotsOnTarget < -1 OR AwayTeamShotsOnTarget < -1 OR HomeTeamCorners < -1 OR AwayTeamCorners < -1 OR HomeTeamFouls < -1 OR AwayTeamFouls < -1 OR HomeTeamYellowCards < -1 OR AwayTeamYellowCards < -1 OR HomeTeamRedCards < -1 OR AwayTeamRedCards < -1, false) THEN 'negative_stat' END,
    CASE WHEN COALESCE(NULLIF(HomeTeamShotsOnTarget, -1) > NULLIF(HomeTeamShots, -1), false)
              OR COALESCE(NULLIF(AwayTeamShotsOnTarget, -1) > NULLIF(AwayTeamShots, -1), false)
         THEN 'target_above_shots' END
  ], lambda x: x IS NOT NULL)) AS rules
  FROM match_records
)
SELECT * FROM r WHERE len(rules) > 0
