SELECT id AS place_id, polygon_id FROM place WHERE country IN ('US', 'CA')
