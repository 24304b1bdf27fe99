-- Station rows inside the study box and ridership rows of December 2024.
SELECT 'station' AS kind, station_id AS id FROM stations
WHERE lat IS NOT NULL AND lon IS NOT NULL AND lat BETWEEN 37.4 AND 37.7 AND lon BETWEEN 126.7 AND 127.3
UNION ALL
SELECT 'ridership', record_no FROM ridership WHERE month = 202412
