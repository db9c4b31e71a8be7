-- uses: stream_parse
SELECT product_name, product_brand, stored_supplier, latest_supplier, count(*) AS messages,
       count(*) FILTER (supplier_name IS DISTINCT FROM stored_supplier) AS other_supplier_messages,
       coalesce(sum(sale_total_price) FILTER (supplier_name IS DISTINCT FROM stored_supplier), 0)
           ::DECIMAL(18, 2) AS other_supplier_revenue
FROM (
    SELECT *,
           first_value(supplier_name) OVER (product ORDER BY seq) AS stored_supplier,
           first_value(supplier_name) OVER (product ORDER BY seq DESC) AS latest_supplier
    FROM stream_parse
    WHERE product_name IS NOT NULL AND product_brand IS NOT NULL
    WINDOW product AS (PARTITION BY product_name, product_brand)
)
WHERE stored_supplier IS DISTINCT FROM latest_supplier
GROUP BY ALL
