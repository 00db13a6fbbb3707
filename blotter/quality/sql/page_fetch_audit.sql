WITH pages AS (
    SELECT page_no, count(*) AS response_count,
           coalesce(page_no - lag(page_no) OVER (ORDER BY page_no) - 1, 0) AS gap_before
    FROM api_pages
    GROUP BY 1
), usable AS (
    SELECT page_no, count(*) AS n, max(response_id) AS chosen_response_id,
           len(arg_max(records, response_id))::INTEGER AS record_count
    FROM {usable_responses}
    GROUP BY 1
), repeated AS (
    SELECT page_no, count(DISTINCT crime_id) AS n
    FROM (FROM {page_records} QUALIFY page_no > min(page_no) OVER (PARTITION BY crime_id))
    GROUP BY 1
)
SELECT page_no, response_count, coalesce(usable.n, 0) AS usable_count, chosen_response_id, record_count,
       CASE WHEN usable.n > 0 THEN coalesce(repeated.n, 0) END AS overlap_count, gap_before
FROM pages LEFT JOIN usable USING (page_no) LEFT JOIN repeated USING (page_no)
