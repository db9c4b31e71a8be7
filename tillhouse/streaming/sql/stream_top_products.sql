-- uses: stream_parse
SELECT product_name, product_brand, last(product_category ORDER BY seq) AS product_category,
       coalesce(sum(sale_quantity), 0)::BIGINT AS total_quantity,
       coalesce(sum(sale_total_price), 0)::DECIMAL(18, 2) AS total_revenue,
       count(*) AS sales_count
FROM stream_parse
WHERE product_name IS NOT NULL AND product_brand IS NOT NULL
GROUP BY ALL
ORDER BY total_quantity DESC, product_name, product_brand
LIMIT 10
