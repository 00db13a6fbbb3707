SELECT line_id, file_name, r IS NULL AS is_corrupt,
       r ->> 'crime_id' AS crime_id, r ->> 'offense_date' AS offense_date,
       r ->> 'agency_crimetype_id' AS agency_crimetype_id, r ->> 'city' AS city, r ->> 'state' AS state,
       r ->> 'coord1' AS coord1, r ->> 'coord2' AS coord2, r ->> 'masked_address' AS masked_address,
       r ->> '$.location.latitude' AS location_latitude, r ->> '$.location.longitude' AS location_longitude,
       r ->> 'category' AS category
FROM (
    SELECT *, CASE WHEN json_valid(payload) THEN
        CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END END AS r
    FROM export_lines
    WHERE regexp_matches(payload, '\S')
)
