WITH used AS (
    SELECT crime_id, agency_crimetype_id AS crime_type, offense_date_datetime AS moment,
           radians(coord1) AS lat, radians(coord2) AS lon
    FROM {located_cases}
    WHERE agency_crimetype_id IS NOT NULL AND offense_date_datetime IS NOT NULL
), repeats AS (
    SELECT a.crime_type, count(*) AS n
    FROM used a SEMI JOIN used b
        ON a.crime_type = b.crime_type AND a.crime_id <> b.crime_id
        AND b.moment < a.moment AND b.moment >= a.moment - INTERVAL 168 HOUR
        AND 2 * 6371000 * asin(sqrt(
            sin((a.lat - b.lat) / 2) ^ 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ^ 2
        )) <= 200
    GROUP BY 1
)
SELECT crime_type, incident_count, coalesce(n, 0) AS near_repeat_count,
       near_repeat_count / incident_count AS near_repeat_share
FROM (SELECT crime_type, count(*) AS incident_count FROM used GROUP BY 1) LEFT JOIN repeats USING (crime_type)
