SELECT DISTINCT id FROM exposure_log WHERE contains(guid, '{tag}')
