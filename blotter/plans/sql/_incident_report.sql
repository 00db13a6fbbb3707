WITH offenses AS (FROM incidents)
SELECT * FROM {monthly_report}
