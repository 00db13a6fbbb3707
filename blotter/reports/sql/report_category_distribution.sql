SELECT *, incident_count / nullif(sum(incident_count) OVER (), 0) AS share
FROM (
    SELECT crime_type_category AS category, sum(monthly_crime_type_count)::BIGINT AS incident_count
    FROM {incident_report}
    GROUP BY 1
)
