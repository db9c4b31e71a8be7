-- uses: csv_data_records, declared_columns
WITH cells AS (
    SELECT file_name, record_no, record_text, unnest(fields) AS cell, generate_subscripts(fields, 1) AS place
    FROM csv_data_records
    WHERE in_sales_file AND sound AND len(fields) = 50
)
SELECT file_name, record_no, 'value' AS reason, arg_min(column_name, place) AS column_name, record_text
FROM cells JOIN declared_columns USING (place)
WHERE cell IS NOT NULL AND NOT CASE kind
    WHEN 'string' THEN length_limit IS NULL OR length(cell) <= length_limit
    WHEN 'date' THEN regexp_full_match(cell, '\d\d?/\d\d?/\d{4}|\d{4}-\d\d-\d\d')
        AND try_strptime(cell, ['%m/%d/%Y', '%Y-%m-%d']) IS NOT NULL
    WHEN 'int' THEN regexp_full_match(cell, ' *[+-]?\d+ *') AND TRY_CAST(cell AS INT) IS NOT NULL
    WHEN 'bigint' THEN regexp_full_match(cell, ' *[+-]?\d+ *') AND TRY_CAST(cell AS BIGINT) IS NOT NULL
    ELSE regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+) *') AND if(
        kind = 'decimal(3,1)', TRY_CAST(cell AS DECIMAL(3, 1)), TRY_CAST(cell AS DECIMAL(10, 2))
    ) IS NOT NULL
END
GROUP BY ALL
UNION ALL
SELECT file_name, record_no, 'shape', NULL, record_text
FROM csv_data_records
WHERE in_sales_file AND NOT (sound AND len(fields) = 50)
