SELECT *
FROM {case_versions}
WHERE update_id IN (
    SELECT first(update_id ORDER BY published_at DESC, update_id DESC)
    FROM incident_updates
    WHERE published_at <= '2023-07-01'
    GROUP BY crime_id
)
