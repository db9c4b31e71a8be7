SELECT id, customer_id, seller_id, product_id, store_id, supplier_id, sale_date,
       sale_quantity AS quantity, sale_total_price AS total_price,
       round((sale_total_price * 1000)::BIGINT // nullif(sale_quantity, 0) * 0.001, 2)::DECIMAL(10, 2)
           AS unit_price
FROM staged_sales
NATURAL JOIN (
    SELECT customer_id, COLUMNS('^(first_name|last_name|email|age|country)$') AS "customer_\1" FROM wh_customers
)
NATURAL JOIN (SELECT seller_id, COLUMNS('^(first_name|last_name|email|country)$') AS "seller_\1" FROM wh_sellers)
NATURAL JOIN (
    SELECT product_id, COLUMNS('^(name|brand|category|price|weight|material)$') AS "product_\1" FROM wh_products
)
NATURAL JOIN (SELECT store_id, COLUMNS('^(name|location|city|country)$') AS "store_\1" FROM wh_stores)
NATURAL JOIN (SELECT supplier_id, COLUMNS('^(name|contact|email)$') AS "supplier_\1" FROM wh_suppliers)
