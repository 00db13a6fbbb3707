SELECT crime_id,
       (row_number() OVER (PARTITION BY crime_id ORDER BY published_at, update_id))::INTEGER AS version_no,
       update_id, published_at AS valid_from, valid_to, valid_to IS NULL AS is_current,
       agency_crimetype_id, category, masked_address, offense_date_datetime
FROM (
    SELECT *, lead(published_at) OVER (PARTITION BY crime_id ORDER BY published_at, update_id) AS valid_to
    FROM {unique_updates}
    WHERE crime_id IS NOT NULL
)
WHERE change_kind <> 'withdraw'
