SELECT offense_year, category,
       count(*) FILTER (month_no = 1) AS m01, count(*) FILTER (month_no = 2) AS m02,
       count(*) FILTER (month_no = 3) AS m03, count(*) FILTER (month_no = 4) AS m04,
       count(*) FILTER (month_no = 5) AS m05, count(*) FILTER (month_no = 6) AS m06,
       count(*) FILTER (month_no = 7) AS m07, count(*) FILTER (month_no = 8) AS m08,
       count(*) FILTER (month_no = 9) AS m09, count(*) FILTER (month_no = 10) AS m10,
       count(*) FILTER (month_no = 11) AS m11, count(*) FILTER (month_no = 12) AS m12,
       count(*) AS year_total
FROM {dated_cases}
GROUP BY 1, 2
