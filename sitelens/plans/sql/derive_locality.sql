-- Locality parsed from each chain store's address.
SELECT store_id, address,
       nullif(regexp_replace(split_part(regexp_extract(address, '\(([^)]*)\)', 1), ',', 1), '^\s+|\s+$', '', 'g'), '') AS locality
FROM chain_stores
