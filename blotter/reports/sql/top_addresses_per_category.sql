SELECT category, (row_number() OVER ranking)::INTEGER AS rank_no, address, incident_count,
       sum(incident_count) OVER ranking / sum(incident_count) OVER (PARTITION BY category) AS cumulative_share,
       last_offense
FROM (
    SELECT category, address, count(*) AS incident_count, max(offense_date_datetime) AS last_offense
    FROM {addressed_incidents}
    WHERE crime_id IS NOT NULL AND address <> 'UNKNOWN'
    GROUP BY 1, 2
)
WINDOW ranking AS (PARTITION BY category ORDER BY incident_count DESC, address)
QUALIFY rank_no <= 10
