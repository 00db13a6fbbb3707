SELECT *, floor(200 * coord1)::INTEGER AS cell_row, floor(200 * coord2)::INTEGER AS cell_col
FROM incidents
WHERE crime_id IS NOT NULL AND coord1 BETWEEN 37.9 AND 38.4 AND coord2 BETWEEN -44.5 AND -43.9
