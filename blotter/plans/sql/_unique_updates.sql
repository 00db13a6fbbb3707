SELECT DISTINCT ON (update_id) * FROM incident_updates
