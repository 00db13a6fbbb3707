WITH incidents AS {new_incidents}, gaps AS (
    SELECT address, offense_date_datetime AS moment,
           moment > lag(moment) OVER (PARTITION BY address ORDER BY moment) + INTERVAL 72 HOUR AS starts_anew
    FROM {addressed_incidents}
    WHERE address <> 'UNKNOWN'
)
SELECT address, min(moment) AS first_offense, max(moment) AS last_offense, count(*) AS incident_count
FROM (SELECT *, count(*) FILTER (starts_anew) OVER (PARTITION BY address ORDER BY moment) AS episode FROM gaps)
GROUP BY address, episode
HAVING count(*) >= 2
