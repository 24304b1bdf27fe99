-- Missing regional figures of registry cafés from the mean of neighbouring regions' cafés, else a constant.
WITH inc AS (SELECT region_code, max(avg_income) AS avg_income FROM region_income WHERE quarter = 20244 GROUP BY region_code),
wrk AS (SELECT region_code, max(workers) AS workers FROM region_workers WHERE quarter = 20244 GROUP BY region_code),
readings AS (SELECT region_code, reading_date, hour, cell_id, max(population) AS population
             FROM living_population GROUP BY region_code, reading_date, hour, cell_id),
pop AS (SELECT region_code, CAST(round_even(avg(population), 0) AS BIGINT) AS living_population FROM readings GROUP BY region_code),
base AS (SELECT l.listing_id, l.region_code, inc.avg_income, wrk.workers, pop.living_population
         FROM cafe_listings l LEFT JOIN inc USING (region_code) LEFT JOIN wrk USING (region_code) LEFT JOIN pop USING (region_code)),
regions AS (SELECT DISTINCT region_code FROM base WHERE region_code IS NOT NULL),
donors AS (SELECT r.region_code, round_even(avg(b.avg_income), 0) AS i, CAST(round_even(avg(b.workers), 0) AS BIGINT) AS w,
                  CAST(round_even(avg(b.living_population), 0) AS BIGINT) AS p
           FROM regions r JOIN base b ON b.region_code IN (r.region_code - 10, r.region_code + 10) GROUP BY r.region_code)
SELECT b.listing_id, b.region_code, coalesce(b.avg_income, d.i) AS avg_income,
       coalesce(b.workers, d.w, CASE WHEN b.region_code IS NOT NULL THEN 0 END) AS workers,
       coalesce(b.living_population, d.p) AS living_population,
       CASE WHEN b.avg_income IS NULL AND d.i IS NOT NULL THEN 'donor' END AS income_rule,
       CASE WHEN b.workers IS NOT NULL OR b.region_code IS NULL THEN NULL WHEN d.w IS NOT NULL THEN 'donor' ELSE 'constant' END AS workers_rule,
       CASE WHEN b.living_population IS NULL AND d.p IS NOT NULL THEN 'donor' END AS population_rule
FROM base b LEFT JOIN donors d USING (region_code)
