SELECT crime_id, offense_date, agency_crimetype_id, city, state, masked_address, category, coord1, coord2,
       offense_date_datetime, NULL::VARCHAR AS precinct
FROM incidents
