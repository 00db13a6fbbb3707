SELECT unnest(['plain', 'partitioned', 'clustered', 'partitioned_clustered']) AS layout, *
FROM {incident_report}
