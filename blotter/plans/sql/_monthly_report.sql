-- Reports on the enclosing statement's `offenses`.
SELECT agency_crimetype_id AS crime_type, date_trunc('month', offense_date_datetime)::DATE AS offense_month,
       min(category) AS crime_type_category, count(crime_id) AS monthly_crime_type_count
FROM offenses
GROUP BY 1, 2
