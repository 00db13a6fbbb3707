WITH dated AS (SELECT *, date_trunc('month', offense_date_datetime)::DATE AS offense_month FROM incidents),
spanning AS (
    SELECT crime_id FROM (SELECT DISTINCT crime_id, offense_month FROM dated) GROUP BY 1 HAVING count(*) > 1
)
SELECT offense_month, count(*) AS row_count, count(dated.crime_id) AS monthly_report_count,
       count(agency_crimetype_id) AS daily_report_count, count(DISTINCT dated.crime_id) AS distinct_cases,
       count(DISTINCT spanning.crime_id) AS cases_in_other_months
FROM dated LEFT JOIN spanning ON dated.crime_id = spanning.crime_id
GROUP BY 1
