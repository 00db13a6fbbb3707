WITH records AS {raw_records}, old AS (
    SELECT date_trunc('month', offense_date_datetime)::DATE AS m, count(*) AS n, count(crime_id) AS ids
    FROM incidents GROUP BY 1
), new AS (
    SELECT date_trunc('month', offense_date_datetime)::DATE AS m, count(*) AS n, count(crime_id) AS ids
    FROM {cleaned_records} GROUP BY 1
)
SELECT coalesce(old.m, new.m) AS offense_month, old.n AS rows_before, new.n AS rows_after,
       old.ids AS reported_before, new.ids AS reported_after
FROM old FULL JOIN new ON old.m IS NOT DISTINCT FROM new.m
