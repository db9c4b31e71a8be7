SELECT customer_first_name, customer_last_name, customer_email, customer_age, customer_country,
       count(DISTINCT [customer_postal_code]) AS customer_rows,
       count(*) AS staged_rows,
       staged_rows * customer_rows AS fact_rows,
       (coalesce(sum(sale_total_price), 0) * (customer_rows - 1))::DECIMAL(18, 2) AS excess_revenue
FROM staged_sales
WHERE COLUMNS('^customer_(first_name|last_name|email|age|country)$') IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
HAVING customer_rows > 1
