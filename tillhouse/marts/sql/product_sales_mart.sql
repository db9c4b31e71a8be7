-- uses: product_quality_mart
SELECT product_id, name, category, total_sold AS total_quantity, total_revenue, sales_count,
       rating::DECIMAL(5, 3) AS rating, reviews
FROM product_quality_mart
