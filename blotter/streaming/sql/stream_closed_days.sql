SELECT category, offense_date_datetime::DATE AS offense_day,
       count(*) FILTER (published_at < offense_date_datetime::DATE + 31) AS final_count,
       count(*) FILTER (published_at >= offense_date_datetime::DATE + 31) AS late_count
FROM {new_incidents}
WHERE offense_date_datetime::DATE + 31 <= (SELECT max(published_at) FROM incident_updates)
GROUP BY 1, 2
