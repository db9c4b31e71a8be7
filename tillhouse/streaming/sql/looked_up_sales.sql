-- uses: stream_parse
-- The dated sales with the greatest warehouse id for each stream key, null where the warehouse lacks it.
SELECT (SELECT max(customer_id) FROM wh_customers WHERE email = customer_email) AS customer_id,
       (SELECT max(seller_id) FROM wh_sellers WHERE email = seller_email) AS seller_id,
       (SELECT max(product_id) FROM wh_products WHERE name = product_name AND brand = product_brand) AS product_id,
       (SELECT max(store_id) FROM wh_stores WHERE name = store_name AND location = store_location) AS store_id,
       *
FROM stream_parse
WHERE sale_date IS NOT NULL
