WITH cases AS {dated_cases}, edges AS (
    SELECT tract_id, unnest(boundary) AS p, unnest(boundary[2:] || boundary[:1]) AS q
    FROM census_tracts
    WHERE len(boundary) >= 3 AND len([c FOR c IN boundary IF isfinite(c.lat) AND isfinite(c.lon)]) = len(boundary)
), holders AS (
    SELECT coord1, coord2, tract_id
    FROM (SELECT DISTINCT coord1, coord2 FROM cases)
    JOIN edges ON coord1 >= least(p.lat, q.lat) AND coord1 < greatest(p.lat, q.lat)
    WHERE coord2 < p.lon + (coord1 - p.lat) / (q.lat - p.lat) * (q.lon - p.lon)
    GROUP BY ALL
    HAVING count(*) % 2 = 1
)
SELECT tract_id, offense_year, district, population, count(*) AS incident_count,
       CASE WHEN population > 0 THEN 1000 * count(*) / population END AS rate_per_1000
FROM cases
LEFT JOIN (SELECT coord1, coord2, min(tract_id) AS tract_id FROM holders GROUP BY 1, 2) USING (coord1, coord2)
LEFT JOIN census_tracts USING (tract_id)
GROUP BY 1, 2, 3, 4
