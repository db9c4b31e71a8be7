SELECT s.seller_id, d.first_name, d.last_name, coalesce(d.country, 'Unknown') AS country,
       sum(total_price)::DECIMAL(18, 2) AS total_revenue,
       count(*) AS total_orders,
       count(DISTINCT customer_id) AS unique_customers,
       round((sum(total_price) * 1000)::HUGEINT // count(total_price) * 0.001, 2)::DECIMAL(18, 2)
           AS avg_order_value
FROM wh_sales s LEFT JOIN wh_sellers d ON d.seller_id = s.seller_id
GROUP BY ALL
