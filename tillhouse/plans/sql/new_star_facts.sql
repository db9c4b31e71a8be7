-- uses: staged_products
-- The facts of a star loaded from staging, without their generated ids.
SELECT customer_email, c.customer_postal_code, seller_email, product_name, p.product_color, p.product_reviews,
       store_name, supplier_name, sale_date, sale_quantity AS quantity, sale_total_price AS total_price,
       round((sale_total_price * 1000)::BIGINT // nullif(sale_quantity, 0) * 0.001, 2)::DECIMAL(10, 2)
           AS unit_price,
       product_category, product_row
FROM staged_sales s
JOIN (
    SELECT DISTINCT customer_first_name, customer_last_name, customer_email, customer_age, customer_country,
           customer_postal_code
    FROM staged_sales
) c USING (customer_first_name, customer_last_name, customer_email, customer_age, customer_country)
JOIN (SELECT *, row_number() OVER () AS product_row FROM staged_products) p
    USING (product_name, product_brand, product_category, product_price, product_weight, product_material)
WHERE (seller_first_name || seller_last_name || seller_email || seller_country) IS NOT NULL
  AND (store_name || store_location || store_city || store_country) IS NOT NULL
  AND (supplier_name || supplier_contact || supplier_email) IS NOT NULL
