WITH first_additions AS (
    FROM incident_updates
    WHERE change_kind = 'add'
    QUALIFY row_number() OVER (PARTITION BY crime_id ORDER BY published_at, update_id) = 1
)
SELECT f.category AS first_category,
       CASE WHEN l.change_kind = 'withdraw' THEN 'withdrawn'
            WHEN f.category IS DISTINCT FROM l.category THEN 'moved' ELSE 'kept' END AS outcome,
       CASE WHEN l.change_kind <> 'withdraw' THEN l.category END AS last_category,
       count(*) AS case_count, count(*) / sum(count(*)) OVER (PARTITION BY f.category) AS share
FROM first_additions f JOIN {latest_updates} l USING (crime_id)
GROUP BY 1, 2, 3
