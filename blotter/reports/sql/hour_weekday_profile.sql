WITH counts AS (
    SELECT category, isodow(offense_day) AS d, hour(offense_date_datetime) AS h, count(*) AS n
    FROM {dated_cases}
    GROUP BY ALL
), slots AS (
    SELECT *, unnest(range(24))::INTEGER AS hour_no
    FROM (SELECT category, sum(n) AS total, unnest(range(1, 8))::INTEGER AS weekday_no FROM counts GROUP BY 1)
)
SELECT slots.category, weekday_no, hour_no, coalesce(n, 0) AS incident_count, incident_count / total AS share
FROM slots LEFT JOIN counts
    ON slots.category IS NOT DISTINCT FROM counts.category AND weekday_no = d AND hour_no = h
