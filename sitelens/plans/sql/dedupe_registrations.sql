-- Cafés registered more than once, collapsed to the earliest listing.
SELECT min(listing_id) AS listing_id, name, lat, lon, address, count(*) AS copies
FROM cafe_listings GROUP BY name, lat, lon, address
