-- Every raw (line, station) pair of either table with its join keys.
WITH st AS (SELECT DISTINCT line, station FROM stations), rd AS (SELECT DISTINCT line, station FROM ridership)
SELECT coalesce(st.line, rd.line) AS line, coalesce(st.station, rd.station) AS station,
       CASE WHEN regexp_matches(regexp_replace(coalesce(st.line, rd.line), '[\s()]', '', 'g'), '^[0-9]+호선') THEN regexp_extract(regexp_replace(coalesce(st.line, rd.line), '[\s()]', '', 'g'), '^([0-9]+)호선', 1) ELSE regexp_replace(coalesce(st.line, rd.line), '[\s()]', '', 'g') END AS line_key, regexp_replace(regexp_replace(regexp_replace(regexp_replace(coalesce(st.station, rd.station), '^\s+|\s+$', '', 'g'), '\([^)]*\)', '', 'g'), '역$', ''), '\s+', '', 'g') AS station_key,
       st.line IS NOT NULL AS in_stations, rd.line IS NOT NULL AS in_ridership
FROM st FULL OUTER JOIN rd ON st.line = rd.line AND st.station = rd.station
