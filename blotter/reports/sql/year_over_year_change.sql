WITH months AS (SELECT category, offense_month, offense_year, month_no, count(*) AS n FROM {dated_cases} GROUP BY ALL)
SELECT m.category, m.offense_month, m.n AS incident_count,
       coalesce(sum(o.n) FILTER (o.offense_year = m.offense_year - 1 AND o.month_no = m.month_no), 0)::BIGINT
           AS prior_year_count,
       (m.n - prior_year_count) / nullif(prior_year_count, 0) AS change_ratio,
       (sum(o.n) FILTER (o.offense_year = m.offense_year))::BIGINT AS year_to_date,
       coalesce(sum(o.n) FILTER (o.offense_year = m.offense_year - 1), 0)::BIGINT AS prior_year_to_date
FROM months m JOIN months o ON m.category IS NOT DISTINCT FROM o.category AND o.month_no <= m.month_no
GROUP BY 1, 2, 3
