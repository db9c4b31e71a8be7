-- uses: stream_parse
SELECT store_name, store_location,
       coalesce(last(store_city ORDER BY seq), 'Unknown') AS city,
       coalesce(last(store_country ORDER BY seq), 'Unknown') AS country,
       sum(sale_total_price)::DECIMAL(18, 2) AS total_revenue,
       count(*) AS total_orders,
       count(DISTINCT customer_email) AS unique_customers,
       sum(sale_quantity)::BIGINT AS total_quantity_sold,
       round((sum(sale_total_price) * 1000)::HUGEINT // count(sale_total_price) * 0.001, 2)::DECIMAL(18, 2)
           AS avg_order_value
FROM stream_parse
WHERE store_name IS NOT NULL AND store_location IS NOT NULL
GROUP BY ALL
