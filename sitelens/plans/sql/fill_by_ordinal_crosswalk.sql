-- Unmatched registry codes paired with unused statistics codes in sorted order per borough.
WITH reg AS (SELECT DISTINCT region_code FROM cafe_listings WHERE region_code IS NOT NULL),
inc AS (SELECT DISTINCT region_code FROM region_income),
old AS (SELECT region_code, region_code // 1000 AS prefix FROM reg WHERE region_code NOT IN (SELECT region_code FROM inc)),
new AS (SELECT region_code, region_code // 1000 AS prefix FROM inc WHERE region_code NOT IN (SELECT region_code FROM reg)),
o AS (SELECT *, row_number() OVER (PARTITION BY prefix ORDER BY region_code) AS i FROM old),
n AS (SELECT *, row_number() OVER (PARTITION BY prefix ORDER BY region_code) AS i FROM new)
SELECT o.region_code AS old_code, n.region_code AS new_code, o.prefix FROM o JOIN n ON o.prefix = n.prefix AND o.i = n.i
