SELECT category, date_trunc('month', offense_date_datetime)::DATE AS offense_month, count(*) AS case_count
FROM {latest_updates}
WHERE change_kind <> 'withdraw'
GROUP BY 1, 2
