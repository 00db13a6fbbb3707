SELECT agency_crimetype_id, offense_date_datetime::DATE AS offense_day,
       min(category) AS category, count(agency_crimetype_id) AS daily_crimes
FROM incidents
GROUP BY 1, 2
