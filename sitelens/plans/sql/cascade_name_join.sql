-- Daily riders of every station name by exact name, else with or without 역, else by the name before its parenthesis.
WITH first_rows AS (SELECT * FROM ridership WHERE month = 202412
                    QUALIFY row_number() OVER (PARTITION BY line, station ORDER BY record_no) = 1),
riders AS (SELECT station AS partner, CAST(round_even(sum(coalesce(board_05, 0) + coalesce(board_06, 0) + coalesce(board_07, 0) + coalesce(board_08, 0) + coalesce(board_09, 0) +
                   coalesce(board_10, 0) + coalesce(board_11, 0) + coalesce(board_12, 0) + coalesce(board_13, 0) + coalesce(board_14, 0) +
                   coalesce(board_15, 0) + coalesce(board_16, 0) + coalesce(board_17, 0) + coalesce(board_18, 0) + coalesce(board_19, 0) +
                   coalesce(board_20, 0) + coalesce(board_21, 0) + coalesce(board_22, 0) + coalesce(board_23, 0) + coalesce(board_24, 0) +
                   coalesce(alight_05, 0) + coalesce(alight_06, 0) + coalesce(alight_07, 0) + coalesce(alight_08, 0) + coalesce(alight_09,
                   0) + coalesce(alight_10, 0) + coalesce(alight_11, 0) + coalesce(alight_12, 0) + coalesce(alight_13, 0) +
                   coalesce(alight_14, 0) + coalesce(alight_15, 0) + coalesce(alight_16, 0) + coalesce(alight_17, 0) + coalesce(alight_18,
                   0) + coalesce(alight_19, 0) + coalesce(alight_20, 0) + coalesce(alight_21, 0) + coalesce(alight_22, 0) +
                   coalesce(alight_23, 0) + coalesce(alight_24, 0)) / 31.0, 0) AS BIGINT) AS daily_riders
           FROM first_rows GROUP BY station),
names AS (SELECT DISTINCT station, trim(split_part(station, '(', 1)) AS base,
                 CASE WHEN station LIKE '%역' THEN left(station, length(station) - 1) ELSE station || '역' END AS alias FROM stations),
found AS (SELECT station, partner, 1 AS rank FROM names JOIN riders ON partner = station
          UNION ALL SELECT station, partner, 2 FROM names JOIN riders ON partner = alias
          UNION ALL SELECT station, partner, 3 FROM names JOIN riders ON trim(split_part(partner, '(', 1)) = base),
best AS (SELECT * FROM found QUALIFY row_number() OVER (PARTITION BY station ORDER BY rank, partner) = 1)
SELECT n.station, b.partner, ['exact', 'alias', 'base'][b.rank] AS tier, r.daily_riders
FROM names n LEFT JOIN best b USING (station) LEFT JOIN riders r USING (partner)
