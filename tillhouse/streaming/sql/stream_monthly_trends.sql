-- uses: stream_parse
SELECT year(sale_date)::INT AS year, month(sale_date)::INT AS month,
       strftime(sale_date, '%Y-%m') AS year_month,
       sum(sale_total_price)::DECIMAL(18, 2) AS monthly_revenue,
       count(*) AS monthly_orders,
       round((sum(sale_total_price) * 1000)::HUGEINT // count(sale_total_price) * 0.001, 2)::DECIMAL(18, 2)
           AS avg_order_size_monthly
FROM stream_parse
WHERE sale_date IS NOT NULL
GROUP BY ALL
