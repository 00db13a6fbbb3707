WITH report AS (
    SELECT year(offense_month)::INTEGER AS y, crime_type_category AS c, crime_type AS t,
           monthly_crime_type_count AS n
    FROM {incident_report}
)
SELECT 'total' AS level_name, NULL::INTEGER AS offense_year, NULL::VARCHAR AS category,
       NULL::VARCHAR AS crime_type, coalesce(sum(n), 0)::BIGINT AS incident_count, NULL::DOUBLE AS share_of_parent
FROM report
UNION ALL
SELECT 'year', y, NULL, NULL, sum(n)::BIGINT, sum(n) / nullif(sum(sum(n)) OVER (), 0)
FROM report GROUP BY y
UNION ALL
SELECT 'category', y, c, NULL, sum(n)::BIGINT, sum(n) / nullif(sum(sum(n)) OVER (PARTITION BY y), 0)
FROM report GROUP BY y, c
UNION ALL
SELECT 'type', y, c, t, sum(n)::BIGINT, sum(n) / nullif(sum(sum(n)) OVER (PARTITION BY y, c), 0)
FROM report GROUP BY y, c, t
