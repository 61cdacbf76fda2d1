SELECT id AS place_id, polygon_id FROM place WHERE chain_id IN (913)
