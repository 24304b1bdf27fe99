-- One row per station key: mean position, lines served, daily riders.
WITH rk AS (
  SELECT *, CASE WHEN regexp_matches(regexp_replace(line, '[\s()]', '', 'g'), '^[0-9]+호선') THEN regexp_extract(regexp_replace(line, '[\s()]', '', 'g'), '^([0-9]+)호선', 1) ELSE regexp_replace(line, '[\s()]', '', 'g') END AS line_key, regexp_replace(regexp_replace(regexp_replace(regexp_replace(station, '^\s+|\s+$', '', 'g'), '\([^)]*\)', '', 'g'), '역$', ''), '\s+', '', 'g') AS station_key FROM ridership
), firsts AS (
  SELECT * FROM rk QUALIFY row_number() OVER (PARTITION BY month, line, station ORDER BY record_no) = 1
), volume AS (
  SELECT line_key, station_key, CAST(round_even(sum(coalesce(board_05, 0) + coalesce(board_06, 0) + coalesce(board_07, 0) + coalesce(board_08, 0) + coalesce(board_09, 0) + coalesce(board_10, 0) + coalesce(board_11, 0) + coalesce(board_12, 0) + coalesce(board_13, 0) + coalesce(board_14, 0) + coalesce(board_15, 0) + coalesce(board_16, 0) + coalesce(board_17, 0) + coalesce(board_18, 0) + coalesce(board_19, 0) + coalesce(board_20, 0) + coalesce(board_21, 0) + coalesce(board_22, 0) + coalesce(board_23, 0) + coalesce(board_24, 0) + coalesce(alight_05, 0) + coalesce(alight_06, 0) + coalesce(alight_07, 0) + coalesce(alight_08, 0) + coalesce(alight_09, 0) + coalesce(alight_10, 0) + coalesce(alight_11, 0) + coalesce(alight_12, 0) + coalesce(alight_13, 0) + coalesce(alight_14, 0) + coalesce(alight_15, 0) + coalesce(alight_16, 0) + coalesce(alight_17, 0) + coalesce(alight_18, 0) + coalesce(alight_19, 0) + coalesce(alight_20, 0) + coalesce(alight_21, 0) + coalesce(alight_22, 0) + coalesce(alight_23, 0) + coalesce(alight_24, 0)) / 31.0, 0) AS BIGINT) AS daily_riders
  FROM firsts WHERE month = 202412 GROUP BY line_key, station_key
), stk AS (
  SELECT *, regexp_replace(regexp_replace(regexp_replace(regexp_replace(station, '^\s+|\s+$', '', 'g'), '\([^)]*\)', '', 'g'), '역$', ''), '\s+', '', 'g') AS station_key FROM stations
), smaster AS (
  SELECT g.station_key, g.lat, g.lon, g.line_count, g.lines, v.daily_riders FROM (
    SELECT station_key, avg(lat) AS lat, avg(lon) AS lon, count(*) AS line_count, list_sort(list(line)) AS lines
    FROM stk GROUP BY station_key) g
  LEFT JOIN (SELECT station_key, sum(daily_riders) AS daily_riders FROM volume GROUP BY station_key) v USING (station_key)
)
SELECT station_key, lat, lon, line_count, lines, daily_riders FROM smaster
