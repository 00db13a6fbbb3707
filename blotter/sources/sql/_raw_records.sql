SELECT * EXCLUDE (location),
       CASE WHEN json_valid(location) THEN location ->> '$.latitude' END AS location_latitude,
       CASE WHEN json_valid(location) THEN location ->> '$.longitude' END AS location_longitude
FROM raw_incidents
