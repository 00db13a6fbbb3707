SELECT offense_date_datetime::DATE AS offense_day, category, count(*) AS row_count, count(crime_id) AS id_count,
       min(offense_date_datetime) AS first_offense, max(offense_date_datetime) AS last_offense
FROM incidents
GROUP BY 1, 2
