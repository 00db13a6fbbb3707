SELECT offense_year, category, count(*) AS incident_count,
       count(*) FILTER (stamp LIKE '%:00:00') AS on_the_hour,
       count(*) FILTER (stamp LIKE '% 12:00:00') AS at_noon,
       count(*) FILTER (stamp LIKE '% 00:00:00') AS at_midnight,
       count(*) FILTER (stamp = '01 00:00:00') AS at_month_start,
       at_midnight / nullif((on_the_hour - at_midnight) / 23, 0) AS midnight_ratio
FROM (SELECT *, strftime(offense_date_datetime, '%d %H:%M:%S') AS stamp FROM {dated_cases})
GROUP BY 1, 2
