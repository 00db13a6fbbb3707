SELECT page_no, response_id, records
FROM (
    SELECT *, CASE WHEN json_valid(body) THEN
        CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END END AS records
    FROM api_pages
    WHERE http_status = 200
)
WHERE len([r FOR r IN records IF json_type(r) IS DISTINCT FROM 'OBJECT']) = 0
