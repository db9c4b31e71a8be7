-- uses: staged_products
SELECT product_name, product_brand, product_category, product_price, product_weight, product_material,
       product_rows, count(*) AS staged_rows, count(*) * product_rows AS fact_rows,
       (coalesce(sum(sale_total_price), 0) * (product_rows - 1))::DECIMAL(18, 2) AS excess_revenue
FROM staged_sales
NATURAL JOIN (
    SELECT product_name, product_brand, product_category, product_price, product_weight, product_material,
           count(*) AS product_rows
    FROM staged_products
    GROUP BY ALL
)
WHERE product_rows > 1
GROUP BY 1, 2, 3, 4, 5, 6, 7
