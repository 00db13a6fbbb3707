SELECT *, (sum(added_count) OVER (PARTITION BY offense_month ORDER BY months_late))::BIGINT AS known_count,
       known_count / sum(added_count) OVER (PARTITION BY offense_month) AS known_share
FROM (
    SELECT date_trunc('month', offense_date_datetime)::DATE AS offense_month,
           date_diff('month', offense_date_datetime, published_at)::INTEGER AS months_late, count(*) AS added_count
    FROM {new_incidents}
    GROUP BY 1, 2
)
