WITH days AS (SELECT category, offense_day, count(*) AS n FROM {dated_cases} GROUP BY 1, 2)
SELECT d.category, d.offense_day, d.n AS incident_count,
       sum(o.n) FILTER (o.offense_day > d.offense_day - 7) / 7 AS mean_7_days,
       (sum(o.n) - d.n)::BIGINT AS prior_28_days,
       d.n >= 5 AND 14 * d.n > prior_28_days AS is_spike
FROM days d JOIN days o
    ON d.category IS NOT DISTINCT FROM o.category AND o.offense_day BETWEEN d.offense_day - 28 AND d.offense_day
GROUP BY 1, 2, 3
