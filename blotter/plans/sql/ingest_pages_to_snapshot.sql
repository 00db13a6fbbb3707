WITH records AS {page_records}
SELECT crime_id, offense_date, agency_crimetype_id, city, state, masked_address, category, coord1, coord2,
       location_latitude, location_longitude, offense_date_datetime
FROM {cleaned_records}
