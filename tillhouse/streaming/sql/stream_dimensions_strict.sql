-- uses: message_values
WITH needed AS (
    SELECT list(column_name ORDER BY place) AS names
    FROM declared_columns
    WHERE column_name NOT IN (
        'id', 'customer_postal_code', 'seller_postal_code', 'sale_customer_id', 'sale_seller_id',
        'sale_product_id', 'sale_quantity', 'sale_total_price', 'store_state'
    )
), judged AS (
    SELECT seq, column_name, place, reading IS NULL OR (kind LIKE '%int' AND contains(written, '.')) AS faulty
    FROM (SELECT seq, unnest((SELECT names FROM needed)) AS column_name FROM well_formed_messages)
    JOIN declared_columns USING (column_name)
    LEFT JOIN message_values USING (seq, column_name)
)
SELECT seq, NOT bool_or(faulty) AS accepted, (count(*) FILTER (faulty))::INT AS fault_count,
       arg_min(column_name, place) FILTER (faulty) AS first_fault
FROM judged
GROUP BY seq
