SELECT product_name, product_brand, product_rating, count(*) AS staged_rows,
       sum(sale_total_price)::DECIMAL(18, 2) AS revenue
FROM staged_sales
WHERE abs(product_rating) >= 10
GROUP BY ALL
