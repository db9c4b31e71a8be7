WITH customers AS (
    SELECT customer_id, max(customer_id) OVER (PARTITION BY email) AS customer FROM wh_customers WHERE email IS NOT NULL
), sellers AS (
    SELECT seller_id, max(seller_id) OVER (PARTITION BY email) AS seller FROM wh_sellers WHERE email IS NOT NULL
), products AS (
    SELECT product_id, first(product_id) OVER newest AS product, first(price) OVER newest AS product_price
    FROM wh_products WHERE name || brand IS NOT NULL
    WINDOW newest AS (PARTITION BY name, brand ORDER BY product_id DESC)
), stores AS (
    SELECT store_id, max(store_id) OVER (PARTITION BY name, location) AS store
    FROM wh_stores WHERE name || location IS NOT NULL
)
SELECT sale_id, customer AS customer_id, seller AS seller_id, product AS product_id, store AS store_id,
       customer_pet_name, product_price, supplier_name, sale_date, upper(dayname(sale_date)) AS sale_day_of_week,
       quantity AS sale_quantity, total_price AS sale_total_price
FROM wh_sales
JOIN customers USING (customer_id) JOIN sellers USING (seller_id)
JOIN products USING (product_id) JOIN stores USING (store_id)
LEFT JOIN (
    SELECT customer, first(pet_name ORDER BY pet_id DESC) AS customer_pet_name
    FROM wh_pets JOIN customers USING (customer_id) GROUP BY customer
) USING (customer)
LEFT JOIN (
    SELECT product, first(name ORDER BY sale_id) AS supplier_name
    FROM wh_sales JOIN products USING (product_id) LEFT JOIN wh_suppliers USING (supplier_id) GROUP BY product
) USING (product)
WHERE sale_date IS NOT NULL
