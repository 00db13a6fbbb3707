WITH records AS {line_records}
SELECT line_id, crime_id, offense_date, agency_crimetype_id, city, state, masked_address, category, coord1, coord2,
       location_latitude, location_longitude, offense_date_datetime,
       date_trunc('month', offense_date_datetime)::DATE AS offense_month
FROM {cleaned_records}
WHERE NOT is_corrupt
