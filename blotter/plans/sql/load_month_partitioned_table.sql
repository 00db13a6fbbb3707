SELECT crime_id, offense_date, agency_crimetype_id, city, state, masked_address, category, coord1, coord2,
       location['latitude'] AS location_latitude, location['longitude'] AS location_longitude,
       offense_date_datetime, date_trunc('month', offense_date_datetime)::DATE AS offense_month
FROM incidents
