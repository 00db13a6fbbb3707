SELECT city AS raw_city, CASE WHEN city IN ('MARROWGATE', 'M') THEN 'Marrowgate' ELSE city END AS clean_city,
       clean_city IS DISTINCT FROM city AS recoded, count(*) AS row_count
FROM raw_incidents
GROUP BY city
