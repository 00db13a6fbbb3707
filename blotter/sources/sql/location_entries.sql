WITH parsed AS (
    SELECT crime_id, location, CASE WHEN json_valid(location) THEN
        CASE WHEN json_type(location) = 'OBJECT' THEN list_distinct(json_keys(location)) END END AS keys
    FROM raw_incidents
)
SELECT crime_id, 'ok' AS location_status, entry_key, location ->> entry_key AS entry_value
FROM (SELECT *, unnest(keys) AS entry_key FROM parsed)
UNION ALL
SELECT crime_id, CASE WHEN location IS NULL THEN 'missing' WHEN keys IS NULL THEN 'malformed' ELSE 'empty' END,
       NULL, NULL
FROM parsed
WHERE coalesce(len(keys), 0) = 0
