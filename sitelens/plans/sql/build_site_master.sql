-- The labelled site table: chain stores and registry listings.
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
)
SELECT source, source_id, name, brand, s, lat, lon, borough, region_code, region_name, address FROM master
