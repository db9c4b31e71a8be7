-- uses: staged_cells
SELECT column_name, narrowest AS length_limit,
       max(length(cell))::INT AS max_length,
       count(*) FILTER (length(cell) > narrowest) AS too_long,
       too_long = 0 AS passed
FROM (
    SELECT *, CASE column_name WHEN 'product_size' THEN 20 WHEN 'store_state' THEN 50 ELSE length_limit END
                  AS narrowest
    FROM staged_cells
    WHERE length_limit IS NOT NULL
)
GROUP BY column_name, narrowest
