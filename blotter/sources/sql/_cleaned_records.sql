-- Cleans the enclosing statement's `records`.
SELECT * REPLACE (
           CASE WHEN city IN ('MARROWGATE', 'M') THEN 'Marrowgate' ELSE city END AS city,
           CASE WHEN regexp_full_match(coord1, '-?\d+(\.\d+)?') THEN coord1::DOUBLE END AS coord1,
           CASE WHEN regexp_full_match(coord2, '-?\d+(\.\d+)?') THEN coord2::DOUBLE END AS coord2
       ),
       CASE WHEN regexp_full_match(offense_date, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?')
            THEN try_cast(offense_date AS TIMESTAMP) END AS offense_date_datetime,
       coord1 AS coord1_text, coord2 AS coord2_text
FROM records
