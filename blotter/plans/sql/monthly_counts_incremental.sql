WITH offenses AS {merged_incidents}
SELECT * FROM {monthly_report}
