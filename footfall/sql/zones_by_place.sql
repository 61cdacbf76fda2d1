SELECT id AS place_id, polygon_id FROM place WHERE id IN (10000074, 10000156, 10000196, 10000237, 10000524, 10000601)
