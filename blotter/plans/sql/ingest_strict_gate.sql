WITH records AS {raw_records}, cleaned AS {cleaned_records}, fields AS (
    SELECT 'offense_date' AS field_name, count(*) AS n, count(offense_date) AS given,
           count(offense_date_datetime) AS valid,
           min(offense_date) FILTER (offense_date_datetime IS NULL) AS first_malformed
    FROM cleaned
    UNION ALL
    SELECT 'coord1', count(*), count(coord1_text), count(coord1), min(coord1_text) FILTER (coord1 IS NULL)
    FROM cleaned
    UNION ALL
    SELECT 'coord2', count(*), count(coord2_text), count(coord2), min(coord2_text) FILTER (coord2 IS NULL)
    FROM cleaned
)
SELECT field_name, n - given AS missing_count, valid AS valid_count, given - valid AS malformed_count,
       first_malformed, bool_and(given = valid) OVER () AS published
FROM fields
