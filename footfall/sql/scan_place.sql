SELECT id, polygon_id, name, external_key, poi_id, chain_id, lat, lon, address, city, state,
       postal_code, naics, country, org_id, source
FROM place
