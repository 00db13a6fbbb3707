SELECT *
FROM {unique_updates}
WHERE change_kind = 'add' AND crime_id IS NOT NULL AND offense_date_datetime IS NOT NULL
