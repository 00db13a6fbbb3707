WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY crime_type) AS type_cases
    FROM (
        SELECT DISTINCT crime_id, agency_crimetype_id AS crime_type
        FROM incidents
        WHERE crime_id NOT IN ('', 'PENDING') AND agency_crimetype_id IS NOT NULL
    )
)
SELECT a.crime_type, b.crime_type AS other_type, count(*) AS shared_cases, count(*) / a.type_cases AS confidence,
       confidence / (b.type_cases / (SELECT count(DISTINCT crime_id) FROM members)) AS lift
FROM members a JOIN members b ON a.crime_id = b.crime_id AND a.crime_type <> b.crime_type
GROUP BY a.crime_type, b.crime_type, a.type_cases, b.type_cases
HAVING count(*) >= 2
