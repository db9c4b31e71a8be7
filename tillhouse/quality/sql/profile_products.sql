SELECT product_category, count(*) AS product_count, avg(product_price) AS avg_price,
       min(product_price) AS min_price, max(product_price) AS max_price, avg(product_rating) AS avg_rating
FROM staged_sales
GROUP BY ALL
