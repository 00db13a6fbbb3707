WITH RECURSIVE hot AS (
    SELECT cell_row, cell_col, count(*) AS incident_count
    FROM {located_cases}
    GROUP BY 1, 2
    QUALIFY count(*) >= 2 * avg(count(*)) OVER ()
), reached AS (
    SELECT cell_row, cell_col, incident_count, cell_row AS to_row, cell_col AS to_col FROM hot
    UNION
    SELECT r.cell_row, r.cell_col, r.incident_count, h.cell_row, h.cell_col
    FROM reached r JOIN hot h ON abs(h.cell_row - to_row) <= 1 AND abs(h.cell_col - to_col) <= 1
)
SELECT *, count(*) OVER region AS region_cells, (sum(incident_count) OVER region)::BIGINT AS region_incidents
FROM (
    SELECT cell_row, cell_col, incident_count, min(to_row) AS region_row,
           first(to_col ORDER BY to_row, to_col) AS region_col
    FROM reached
    GROUP BY 1, 2, 3
)
WINDOW region AS (PARTITION BY region_row, region_col)
