WITH records AS {raw_records}
SELECT date_trunc('month', offense_date_datetime)::DATE AS offense_month, category,
       count(*) AS row_count, min(crime_id) AS first_crime_id
FROM (
    SELECT * FROM incidents WHERE year(offense_date_datetime) IS DISTINCT FROM 2022
    UNION ALL BY NAME
    SELECT * FROM {cleaned_records} WHERE year(offense_date_datetime) = 2022
)
GROUP BY 1, 2
