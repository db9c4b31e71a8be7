-- uses: new_star_facts
SELECT product_category AS category,
       coalesce(sum(total_price), 0)::DECIMAL(18, 2) AS category_revenue,
       coalesce(sum(quantity), 0)::BIGINT AS category_total_quantity,
       count(DISTINCT product_row) AS products_count
FROM new_star_facts
GROUP BY ALL
