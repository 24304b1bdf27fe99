-- One quarter's income and workers and the mean living population per registry café.
WITH inc AS (SELECT region_code, max(avg_income) AS avg_income FROM region_income WHERE quarter = 20244 GROUP BY region_code),
wrk AS (SELECT region_code, max(workers) AS workers FROM region_workers WHERE quarter = 20244 GROUP BY region_code),
readings AS (SELECT region_code, reading_date, hour, cell_id, max(population) AS population
             FROM living_population GROUP BY region_code, reading_date, hour, cell_id),
pop AS (SELECT region_code, CAST(round_even(avg(population), 0) AS BIGINT) AS living_population FROM readings GROUP BY region_code)
SELECT l.listing_id, l.region_code, inc.avg_income, wrk.workers, pop.living_population
FROM cafe_listings l LEFT JOIN inc USING (region_code) LEFT JOIN wrk USING (region_code) LEFT JOIN pop USING (region_code)
