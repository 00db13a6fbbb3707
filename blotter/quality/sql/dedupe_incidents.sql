SELECT * EXCLUDE (entries)
FROM (
    SELECT crime_id, offense_date, agency_crimetype_id, city, state, masked_address, category, coord1, coord2,
           location['latitude'] AS location_latitude, location['longitude'] AS location_longitude,
           offense_date_datetime, list_sort(map_entries(location)) AS entries, count(*) AS copies
    FROM incidents
    GROUP BY ALL
)
