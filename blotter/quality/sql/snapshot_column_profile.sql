SELECT column_name, (SELECT count(*) FROM incidents) AS row_count, figures.filled AS non_null_count,
       CASE WHEN column_name <> 'location' THEN figures.different END AS distinct_count,
       CASE WHEN figures.type = 'VARCHAR' THEN figures.longest::INTEGER END AS max_length
FROM (
    UNPIVOT (
        SELECT struct_pack(
            filled := count(COLUMNS(*)), different := count(DISTINCT COLUMNS(*)),
            longest := max(length(COLUMNS(*)::VARCHAR)), type := typeof(any_value(COLUMNS(*)))
        )
        FROM incidents
    ) ON COLUMNS(*) INTO NAME column_name VALUE figures
)
