WITH period AS (
    SELECT *, monthly_crime_type_count AS n
    FROM {incident_report}
    WHERE offense_month >= DATE '2021-07-01' AND offense_month < DATE '2023-02-01'
), panels AS (
    SELECT 'total' AS panel, coalesce(sum(n), 0) AS n FROM period
    UNION ALL BY NAME SELECT 'category' AS panel, crime_type_category AS category, sum(n) AS n FROM period GROUP BY 2
    UNION ALL BY NAME SELECT 'month' AS panel, offense_month, sum(n) AS n FROM period GROUP BY 2
    UNION ALL BY NAME SELECT 'type' AS panel, crime_type, sum(n) AS n FROM period GROUP BY 2
)
SELECT panel,
       (row_number() OVER (PARTITION BY panel ORDER BY n DESC, category, offense_month, crime_type))::INT AS rank_no,
       category, offense_month, crime_type, n::BIGINT AS incident_count,
       n / nullif((SELECT sum(n) FROM period), 0) AS share
FROM panels
QUALIFY panel <> 'type' OR rank_no <= 10
