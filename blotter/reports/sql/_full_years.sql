SELECT offense_year FROM {dated_cases} GROUP BY 1 QUALIFY 2 * count(*) >= max(count(*)) OVER ()
