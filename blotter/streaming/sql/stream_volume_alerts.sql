SELECT category, offense_day, incident_count, coalesce(n, 0) AS baseline_count
FROM (
    SELECT category, offense_date_datetime::DATE AS offense_day, count(*) AS incident_count
    FROM {new_incidents}
    GROUP BY 1, 2
)
LEFT JOIN (SELECT category, count(*) AS n FROM {dated_cases} WHERE offense_year = 2022 GROUP BY 1) USING (category)
WHERE category IS NOT NULL AND incident_count >= 2 AND 730 * incident_count > 3 * baseline_count
