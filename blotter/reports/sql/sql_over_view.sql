SELECT offense_date_datetime::DATE AS offense_day, count(crime_id) AS incident_count,
       count(DISTINCT crime_id) AS case_count
FROM incidents
GROUP BY 1
