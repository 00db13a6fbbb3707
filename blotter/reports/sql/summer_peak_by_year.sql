SELECT offense_year,
       coalesce(sum(n) FILTER (month_no BETWEEN 6 AND 8), 0)::BIGINT AS summer_count,
       coalesce(sum(n) FILTER (month_no NOT BETWEEN 6 AND 8), 0)::BIGINT AS other_count,
       count(*)::INTEGER AS months_covered,
       (summer_count / 92) / nullif(other_count / (245 + day(last_day(make_date(offense_year, 2, 1)))), 0)
           AS summer_ratio,
       first(month_no ORDER BY n DESC, month_no) BETWEEN 6 AND 8 AS peak_in_summer
FROM (SELECT offense_year, month_no, count(*) AS n FROM {dated_cases} GROUP BY 1, 2)
GROUP BY 1
