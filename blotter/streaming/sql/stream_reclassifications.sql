WITH updates AS {unique_updates}
SELECT a.update_id AS add_id, c.update_id AS correction_id, crime_id,
       a.agency_crimetype_id AS old_type, c.agency_crimetype_id AS new_type,
       (epoch_us(c.published_at) - epoch_us(a.published_at)) // 60000000 AS delay_minutes
FROM updates a JOIN updates c USING (crime_id)
WHERE a.change_kind = 'add' AND c.change_kind = 'correct' AND old_type IS DISTINCT FROM new_type
  AND c.published_at BETWEEN a.published_at AND a.published_at + INTERVAL 720 HOUR
