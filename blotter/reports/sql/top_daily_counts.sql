SELECT (row_number() OVER (
           ORDER BY daily_crimes DESC, offense_day NULLS LAST, agency_crimetype_id NULLS LAST
       ))::INTEGER AS rank_no, *
FROM {daily_report}
QUALIFY rank_no <= 20
