SELECT * FROM {incident_report}
