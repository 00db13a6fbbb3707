WITH cells AS (
    SELECT offense_year, cell_row, cell_col, sum(n)::BIGINT AS incident_count,
           first(category ORDER BY category IS NULL, n DESC, category) AS top_category
    FROM (
        SELECT year(offense_date_datetime)::INTEGER AS offense_year, cell_row, cell_col, category, count(*) AS n
        FROM {located_cases}
        GROUP BY ALL
    )
    GROUP BY 1, 2, 3
)
SELECT offense_year, c.cell_row, c.cell_col, c.incident_count,
       sum(o.incident_count)::BIGINT AS neighborhood_count, c.top_category
FROM cells c JOIN cells o USING (offense_year)
WHERE abs(c.cell_row - o.cell_row) <= 1 AND abs(c.cell_col - o.cell_col) <= 1
GROUP BY ALL
