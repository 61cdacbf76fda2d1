SELECT id AS project_id, chain_id, place_ids, country_id AS country_ids FROM project WHERE id = {project_id}
