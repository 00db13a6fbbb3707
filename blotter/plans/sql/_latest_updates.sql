SELECT *
FROM incident_updates
WHERE crime_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY crime_id ORDER BY published_at DESC, update_id DESC) = 1
