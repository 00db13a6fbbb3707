WITH cases AS {dated_cases}, filled AS (
    SELECT offense_year, wanted.category, month_no,
           count(*) FILTER (cases.category IS NOT DISTINCT FROM wanted.category) AS n
    FROM (SELECT DISTINCT offense_year, category FROM cases) wanted JOIN cases USING (offense_year)
    GROUP BY 1, 2, 3
)
SELECT offense_year, category, count(*)::INTEGER AS months_observed, sum(n)::BIGINT AS incident_count,
       CASE WHEN count(*) > 1 THEN regr_slope(n, month_no) END AS monthly_slope
FROM filled
GROUP BY 1, 2
