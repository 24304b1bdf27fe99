-- Bus stops within 100, 300 and 500 m and station points within 500 m of each site.
WITH freq AS (SELECT name FROM cafe_listings WHERE name IS NOT NULL GROUP BY name HAVING count(*) >= 5), parsed AS (
  SELECT address,
         json_extract_string(response, '$.documents[0].address.h_code') AS a,
         json_extract_string(response, '$.documents[0].road_address.h_code') AS r
  FROM geocode_responses WHERE status = 200 AND json_valid(response)
), codes AS (
  SELECT address, min(CAST(coalesce(a, r) AS BIGINT) // 100) AS region_code
  FROM parsed WHERE regexp_full_match(coalesce(a, r), '[0-9]+') GROUP BY address
), master AS (
  SELECT 'chain' AS source, s.store_id AS source_id, s.name, '하루별커피' AS brand, 1 AS s, s.lat, s.lon, s.borough,
         c.region_code, CAST(NULL AS VARCHAR) AS region_name, s.address
  FROM chain_stores s LEFT JOIN codes c ON s.address = c.address
  UNION ALL
  SELECT 'registry', l.listing_id, l.name, CASE
      WHEN l.name IS NULL THEN '프랜차이즈외'
      WHEN contains(l.name, '가온커피') THEN '가온커피'
      WHEN contains(l.name, '바람다방') THEN '바람다방'
      WHEN starts_with(l.name, '솔빛커피') OR l.name = '솔빛' THEN '솔빛커피'
      WHEN contains(l.name, '큰잔커피') OR l.name = '큰잔' THEN '큰잔커피'
      WHEN f.name IS NOT NULL AND l.name NOT IN ('커피하우스', '카페집', '다방', '휴게실', '찻집', '커피숍') THEN '기타프랜차이즈'
      ELSE '프랜차이즈외'
    END, 0, l.lat, l.lon, l.borough, l.region_code, l.region_name, l.address
  FROM cafe_listings l LEFT JOIN freq f ON l.name = f.name
), sites AS (
  SELECT * FROM master WHERE lat IS NOT NULL AND lon IS NOT NULL AND lat BETWEEN 37.4 AND 37.7 AND lon BETWEEN 126.7 AND 127.3
), rk AS (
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
), stops AS (
  SELECT y AS lat, x AS lon FROM bus_stops WHERE x IS NOT NULL AND y IS NOT NULL AND NOT (x = 0 AND y = 0)
), bus AS (
  SELECT a.source, a.source_id, 2.0 * 6371.0088 * asin(least(1.0, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2) + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS d FROM sites a JOIN stops b ON abs(a.lat - b.lat) < 0.01
), st AS (
  SELECT a.source, a.source_id, 2.0 * 6371.0088 * asin(least(1.0, sqrt(pow(sin(radians(m.lat - a.lat) / 2), 2) + cos(radians(a.lat)) * cos(radians(m.lat)) * pow(sin(radians(m.lon - a.lon) / 2), 2)))) AS d FROM sites a JOIN smaster m ON abs(a.lat - m.lat) < 0.01
)
SELECT a.source, a.source_id,
       (SELECT count(*) FROM bus WHERE bus.source = a.source AND bus.source_id = a.source_id AND d <= 0.1) AS bus_100m,
       (SELECT count(*) FROM bus WHERE bus.source = a.source AND bus.source_id = a.source_id AND d <= 0.3) AS bus_300m,
       (SELECT count(*) FROM bus WHERE bus.source = a.source AND bus.source_id = a.source_id AND d <= 0.5) AS bus_500m,
       (SELECT count(*) FROM st WHERE st.source = a.source AND st.source_id = a.source_id AND d <= 0.5) AS stations_500m
FROM sites a
