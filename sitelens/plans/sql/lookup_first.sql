-- Region attributes of the first registry listing at each chain store's address.
WITH firsts AS (
  SELECT address, listing_id, region_code, region_name FROM cafe_listings WHERE address IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY address ORDER BY listing_id) = 1
)
SELECT s.store_id, f.listing_id, f.region_code, f.region_name FROM chain_stores s LEFT JOIN firsts f ON s.address = f.address
