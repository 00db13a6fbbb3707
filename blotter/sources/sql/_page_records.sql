SELECT page_no, record_no::INTEGER AS record_no,
       r ->> 'crime_id' AS crime_id, r ->> 'offense_date' AS offense_date,
       r ->> 'agency_crimetype_id' AS agency_crimetype_id, r ->> 'city' AS city, r ->> 'state' AS state,
       r ->> 'coord1' AS coord1, r ->> 'coord2' AS coord2, r ->> 'masked_address' AS masked_address,
       r ->> '$.location.latitude' AS location_latitude, r ->> '$.location.longitude' AS location_longitude,
       r ->> 'category' AS category
FROM (
    SELECT page_no, unnest(records) AS r, generate_subscripts(records, 1) AS record_no
    FROM (SELECT page_no, arg_max(records, response_id) AS records FROM {usable_responses} GROUP BY page_no)
)
