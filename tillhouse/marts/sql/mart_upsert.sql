-- uses: customer_sales_mart
SELECT mart.*, if(bought_since, DATE '2024-01-01', DATE '2023-07-01') AS created_date
FROM customer_sales_mart mart
JOIN (
    SELECT customer_id, bool_or(sale_date IS NULL OR sale_date >= DATE '2023-07-01') AS bought_since
    FROM wh_sales
    GROUP BY ALL
) USING (customer_id)
