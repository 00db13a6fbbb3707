SELECT crime_id, agency_crimetype_id, category, masked_address, offense_date_datetime,
       date_trunc('month', offense_date_datetime)::DATE AS offense_month
FROM incidents
WHERE year(offense_date_datetime) = 2022 AND category = 'Assault'
