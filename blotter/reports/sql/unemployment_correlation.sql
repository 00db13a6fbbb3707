WITH rates AS (
    FROM city_indicators
    WHERE series_name = 'unemployment_rate' AND isfinite(reading)
    QUALIFY row_number() OVER (PARTITION BY period_start ORDER BY published_on DESC, reading_id DESC) = 1
), lagged AS (
    SELECT *, unnest(range(7))::INTEGER AS lag_months, offense_year IN {full_years} AS is_full
    FROM (SELECT category, offense_year, offense_month, count(*) AS n FROM {dated_cases} GROUP BY ALL)
)
SELECT category, lag_months, count(reading) AS month_count,
       CASE WHEN count(reading) >= 3 AND isfinite(corr(n, reading)) THEN corr(n, reading) END AS correlation
FROM lagged LEFT JOIN rates ON is_full AND period_start = offense_month - to_months(lag_months)
GROUP BY 1, 2
