SELECT (row_number() OVER (ORDER BY page_no, record_no))::INTEGER AS fetch_no,
       page_no, record_no, crime_id, offense_date, agency_crimetype_id, category
FROM {page_records}
QUALIFY fetch_no <= 300
