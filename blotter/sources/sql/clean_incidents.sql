WITH records AS {raw_records}
SELECT crime_id, offense_date, agency_crimetype_id, city, state, masked_address, category, coord1, coord2,
       location_latitude, location_longitude, offense_date_datetime,
       offense_date IS NOT NULL AND offense_date_datetime IS NULL AS time_malformed,
       (coord1_text IS NOT NULL AND coord1 IS NULL)
           OR (coord2_text IS NOT NULL AND coord2 IS NULL) AS coord_malformed
FROM {cleaned_records}
