-- Brand group of every café registry listing.
WITH freq AS (SELECT name FROM cafe_listings WHERE name IS NOT NULL GROUP BY name HAVING count(*) >= 5)
SELECT l.listing_id, l.name, CASE
      WHEN l.name IS NULL THEN '프랜차이즈외'
      WHEN contains(l.name, '가온커피') THEN '가온커피'
      WHEN contains(l.name, '바람다방') THEN '바람다방'
      WHEN starts_with(l.name, '솔빛커피') OR l.name = '솔빛' THEN '솔빛커피'
      WHEN contains(l.name, '큰잔커피') OR l.name = '큰잔' THEN '큰잔커피'
      WHEN f.name IS NOT NULL AND l.name NOT IN ('커피하우스', '카페집', '다방', '휴게실', '찻집', '커피숍') THEN '기타프랜차이즈'
      ELSE '프랜차이즈외'
    END AS brand
FROM cafe_listings l LEFT JOIN freq f ON l.name = f.name
