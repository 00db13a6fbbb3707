SELECT date_trunc('month', offense_date_datetime)::DATE AS offense_month, count(crime_id) AS incident_count
FROM incidents
WHERE year(offense_date_datetime) = 2022
GROUP BY 1
