SELECT store_country, sum(sale_total_price)::DECIMAL(18, 2) AS total_revenue,
       avg(sale_total_price) AS avg_sale_amount, count(*) AS total_sales
FROM staged_sales
GROUP BY ALL
