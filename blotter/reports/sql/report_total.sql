SELECT count(crime_id) AS total_incidents FROM incidents
