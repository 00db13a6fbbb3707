WITH reports AS (
    SELECT DISTINCT crime_id, agency_crimetype_id, address, epoch_us(offense_date_datetime) AS micros
    FROM {addressed_incidents}
    WHERE address <> 'UNKNOWN'
)
SELECT a.crime_id AS first_id, b.crime_id AS second_id, min(abs(a.micros - b.micros)) // 1000000 AS gap_seconds
FROM reports a JOIN reports b USING (agency_crimetype_id, address)
WHERE a.crime_id < b.crime_id AND abs(a.micros - b.micros) <= 1800 * 1000000
GROUP BY 1, 2
