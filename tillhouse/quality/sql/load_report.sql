-- uses: valid_file_sales
WITH files AS (
    SELECT file_name, count(*) - 1 AS data_records,
           regexp_matches(file_name, 'MOCK_DATA|mock_data') AND ends_with(file_name, '.csv') AS is_sales_file
    FROM csv_records
    GROUP BY file_name
)
SELECT file_name,
       CASE WHEN NOT is_sales_file THEN 'ignored' WHEN bad > 0 THEN 'rejected' ELSE 'loaded' END AS status,
       data_records,
       CASE WHEN is_sales_file THEN coalesce(bad, 0) END AS bad_records,
       coalesce(loaded, 0) AS rows_loaded,
       coalesce(revenue, 0)::DECIMAL(18, 2) AS revenue_loaded
FROM files
LEFT JOIN (SELECT file_name, count(*) AS bad FROM csv_rejects GROUP BY ALL) USING (file_name)
LEFT JOIN (
    SELECT file_name, count(*) AS loaded, sum(sale_total_price) AS revenue FROM valid_file_sales GROUP BY ALL
) USING (file_name)
