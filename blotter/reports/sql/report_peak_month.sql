SELECT year(offense_month)::INTEGER AS offense_year, *
FROM (
    SELECT date_trunc('month', offense_date_datetime)::DATE AS offense_month, count(crime_id) AS incident_count
    FROM incidents
    WHERE offense_date_datetime IS NOT NULL
    GROUP BY 1
)
QUALIFY row_number() OVER (PARTITION BY offense_year ORDER BY incident_count DESC, offense_month) = 1
