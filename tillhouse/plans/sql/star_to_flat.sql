SELECT * REPLACE (strftime(sale_date, '%Y-%m') AS year_month)
FROM (SELECT *, NULL AS year_month FROM wh_sales)
LEFT JOIN (SELECT customer_id, COLUMNS(* EXCLUDE customer_id) AS "customer_\0" FROM wh_customers) USING (customer_id)
LEFT JOIN (SELECT seller_id, COLUMNS(* EXCLUDE seller_id) AS "seller_\0" FROM wh_sellers) USING (seller_id)
LEFT JOIN (
    SELECT product_id, COLUMNS(* EXCLUDE (product_id, pet_category)) AS "product_\0", pet_category FROM wh_products
) USING (product_id)
LEFT JOIN (SELECT store_id, COLUMNS(* EXCLUDE store_id) AS "store_\0" FROM wh_stores) USING (store_id)
LEFT JOIN (SELECT supplier_id, COLUMNS(* EXCLUDE supplier_id) AS "supplier_\0" FROM wh_suppliers) USING (supplier_id)
