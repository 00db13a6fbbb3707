WITH marked AS (
    SELECT agency_crimetype_id AS crime_type, date_trunc('month', offense_date_datetime)::DATE AS offense_month,
           category, min(category) OVER (PARTITION BY crime_type, offense_month) AS smallest,
           count(category) OVER (PARTITION BY crime_type, offense_month, category) AS peers
    FROM incidents
)
SELECT crime_type, offense_month, count(DISTINCT category) AS category_count, min(category) AS report_category,
       first(category ORDER BY peers DESC, category) AS majority_category,
       count(*) FILTER (category <> smallest) AS misfiled_rows,
       count(*) FILTER (category IS NULL) AS uncategorized_rows
FROM marked
GROUP BY 1, 2
HAVING category_count >= 2
