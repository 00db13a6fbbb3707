WITH points AS (
    SELECT *, coord1 BETWEEN 37.9 AND 38.4 AND coord2 BETWEEN -44.5 AND -43.9 AS is_usable,
           try_cast(regexp_extract(location['latitude'], '^-?\d+(\.\d+)?$') AS DOUBLE) AS lat,
           try_cast(regexp_extract(location['longitude'], '^-?\d+(\.\d+)?$') AS DOUBLE) AS lon
    FROM incidents
), usual AS (
    SELECT masked_address, coord1 AS usual_lat, coord2 AS usual_lon
    FROM points
    WHERE is_usable AND trim(masked_address, ' ') <> '' AND masked_address <> 'UNKNOWN'
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY masked_address ORDER BY count(*) DESC, coord1, coord2) = 1
), sourced AS (
    SELECT *, CASE WHEN is_usable THEN 'columns'
                   WHEN lat BETWEEN 37.9 AND 38.4 AND lon BETWEEN -44.5 AND -43.9 THEN 'location'
                   WHEN usual_lat IS NOT NULL THEN 'address'
                   ELSE 'none' END AS position_source
    FROM points LEFT JOIN usual USING (masked_address)
)
SELECT crime_id, masked_address,
       CASE position_source WHEN 'columns' THEN coord1 WHEN 'location' THEN lat ELSE usual_lat END AS latitude,
       CASE position_source WHEN 'columns' THEN coord2 WHEN 'location' THEN lon ELSE usual_lon END AS longitude,
       position_source
FROM sourced
