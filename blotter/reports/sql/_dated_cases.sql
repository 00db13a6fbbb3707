SELECT *, year(offense_date_datetime)::INTEGER AS offense_year, month(offense_date_datetime)::INTEGER AS month_no,
       date_trunc('month', offense_date_datetime)::DATE AS offense_month, offense_date_datetime::DATE AS offense_day
FROM incidents
WHERE crime_id IS NOT NULL AND offense_date_datetime IS NOT NULL
