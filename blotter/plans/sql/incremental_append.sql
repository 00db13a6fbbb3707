SELECT run_no, date_trunc('month', offense_date_datetime)::DATE AS offense_month,
       count(*) AS row_count, count(crime_id) AS id_count
FROM (
    SELECT 0 AS run_no, crime_id, offense_date_datetime FROM incidents
    UNION ALL
    SELECT CASE WHEN published_at < '2023-06-01' THEN 1 WHEN published_at < '2023-08-01' THEN 2 ELSE 3 END,
           crime_id, offense_date_datetime
    FROM {unique_updates}
    WHERE change_kind = 'add'
)
GROUP BY 1, 2
