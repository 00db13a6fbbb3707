SELECT update_id, published_at, change_kind, crime_id, agency_crimetype_id, offense_date_datetime,
       coalesce(published_at > offense_date_datetime + INTERVAL 720 HOUR, false) AS is_late
FROM {unique_updates}
