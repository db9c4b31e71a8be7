SELECT kept.pet_type, p.category,
       count(*) AS sales_count,
       count(DISTINCT s.customer_id) AS customers,
       coalesce(sum(total_price), 0)::DECIMAL(18, 2) AS revenue
FROM wh_sales s
LEFT JOIN (SELECT DISTINCT customer_id, pet_type FROM wh_pets WHERE pet_type IS NOT NULL) kept
    ON kept.customer_id = s.customer_id
LEFT JOIN wh_products p ON p.product_id = s.product_id
GROUP BY ALL
