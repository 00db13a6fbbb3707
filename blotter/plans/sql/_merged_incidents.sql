SELECT * FROM incidents ANTI JOIN incident_updates USING (crime_id)
UNION ALL BY NAME
SELECT * FROM {latest_updates} WHERE change_kind <> 'withdraw'
