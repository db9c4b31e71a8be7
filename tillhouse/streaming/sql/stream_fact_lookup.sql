-- uses: looked_up_sales
SELECT seq, customer_id, seller_id, product_id, store_id, sale_date, sale_quantity, sale_total_price
FROM looked_up_sales
WHERE COLUMNS('^(customer|seller|product|store)_id$') IS NOT NULL
