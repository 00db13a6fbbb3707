SELECT (row_number() OVER (ORDER BY incident_count DESC, crime_type NULLS LAST))::INTEGER AS rank_no, *
FROM (SELECT agency_crimetype_id AS crime_type, count(crime_id) AS incident_count FROM incidents GROUP BY 1)
QUALIFY rank_no <= 10
