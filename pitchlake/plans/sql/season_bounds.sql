-- Fixed season bounds per distinct season label.
SELECT Season,
       CASE WHEN regexp_matches(split_part(Season, '-', 1), '^[0-9]{4}$')
            THEN make_date(CAST(split_part(Season, '-', 1) AS INTEGER), 8, 1) END AS SeasonStartDate,
       CASE WHEN regexp_matches(split_part(Season, '-', 2), '^[0-9]{4}$')
            THEN make_date(CAST(split_part(Season, '-', 2) AS INTEGER), 5, 31) END AS SeasonEndDate
FROM (SELECT DISTINCT Season FROM match_records)
