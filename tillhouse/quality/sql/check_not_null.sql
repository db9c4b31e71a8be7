-- uses: staged_cells
SELECT column_name, required,
       count(*) FILTER (present AND cell IS NULL) AS null_count,
       count(*) FILTER (cell = '') AS empty_count,
       NOT (required AND null_count > 0) AS passed
FROM staged_cells
GROUP BY column_name, required
