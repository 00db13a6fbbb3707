SELECT offense_month, incident_count, reading AS officers, period_start AS officers_as_of,
       incident_count / reading AS per_officer
FROM (SELECT offense_month, count(*) AS incident_count FROM {dated_cases} GROUP BY 1)
LEFT JOIN (FROM city_indicators WHERE series_name = 'sworn_officers' AND isfinite(reading) AND reading > 0)
    ON period_start <= offense_month
QUALIFY row_number() OVER (
    PARTITION BY offense_month ORDER BY period_start DESC, published_on DESC, reading_id DESC
) = 1
