-- The records after each file's first, split into fields. An unquoted empty field is null.
WITH split AS (
    SELECT *,
           regexp_matches(file_name, 'MOCK_DATA|mock_data') AND ends_with(file_name, '.csv') AS in_sales_file,
           regexp_full_match(record_text || ',', '(("([^"]|"")*"|[^",\r\n]*),)*') AS sound,
           [if(f LIKE '"%', replace(f[2:-3], '""', '"'), nullif(f[:-2], ''))
            FOR f IN regexp_extract_all(record_text || ',', '("([^"]|"")*"|[^,]*),')] AS fields
    FROM csv_records
)
SELECT *, first_value(fields) OVER in_file AS header
FROM split
WINDOW in_file AS (PARTITION BY file_name ORDER BY record_no)
QUALIFY row_number() OVER in_file > 1
