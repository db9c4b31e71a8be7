-- uses: well_formed_messages, declared_columns
-- One row per message and field it has: the text as written, and the value it reads as, also as text.
WITH members AS (
    SELECT seq, payload, unnest(json_keys(payload)) AS column_name FROM well_formed_messages
), written AS (
    SELECT seq, column_name, kind,
           json_extract_string(payload, '/' || column_name) AS written,
           json_type(payload, '/' || column_name) AS json_kind,
           CASE WHEN regexp_full_match(written, '[+-]?\d+') THEN TRY_CAST(written AS HUGEINT)
                WHEN json_kind = 'DOUBLE' THEN TRY_CAST(trunc(TRY_CAST(written AS DOUBLE)) AS HUGEINT)
           END AS whole,
           nullif(regexp_extract(written, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1), '') AS numeral,
           regexp_extract(written, '^(\d\d?)/(0?[1-9]|[12]\d|3[01])/(\d{4})$', ['m', 'd', 'y']) AS mdy,
           TRY_CAST(mdy['y'] || '-' || mdy['m'] || '-1' AS DATE) AS month_start
    FROM members JOIN declared_columns USING (column_name)
)
SELECT seq, column_name, written,
       CASE kind
           WHEN 'string' THEN if(json_kind IN ('OBJECT', 'ARRAY'), NULL, written)
           WHEN 'int' THEN TRY_CAST(whole AS INT)::TEXT
           WHEN 'bigint' THEN TRY_CAST(whole AS BIGINT)::TEXT
           WHEN 'decimal(10,2)' THEN TRY_CAST(numeral AS DECIMAL(10, 2))::TEXT
           WHEN 'decimal(3,1)' THEN TRY_CAST(numeral AS DECIMAL(3, 1))::TEXT
           WHEN 'date' THEN least(month_start + (TRY_CAST(mdy['d'] AS INT) - 1), last_day(month_start))::TEXT
       END AS reading
FROM written
