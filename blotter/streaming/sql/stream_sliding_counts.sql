SELECT category, window_start, window_start + 7 AS window_end, count(*) AS incident_count
FROM (SELECT category, offense_date_datetime::DATE - unnest(range(7))::INTEGER AS window_start FROM {new_incidents})
GROUP BY 1, 2
