SELECT offense_year, count(*) AS incident_count,
       count(*) FILTER (wording LIKE '%misdemeanor%') AS misdemeanor_count,
       count(*) FILTER (wording LIKE '%misdemeanor%' AND wording LIKE '%vandalism%') AS vandalism_count,
       count(*) FILTER (wording LIKE '%misdemeanor%' AND wording LIKE '%shoplifting%') AS shoplifting_count,
       misdemeanor_count / incident_count AS misdemeanor_share
FROM (SELECT *, lower(regexp_replace(agency_crimetype_id, '[^A-Za-z]', '-', 'g')) AS wording FROM {dated_cases})
GROUP BY 1
