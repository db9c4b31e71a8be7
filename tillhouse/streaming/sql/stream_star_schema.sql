-- uses: loadable_sales, latest_customers, latest_sellers, latest_products, latest_stores, sale_days
SELECT seq, customer_email, c.customer_postal_code, seller_email, e.seller_last_name,
       product_name, product_brand, p.product_price, p.supplier_name, store_name, store_location, t.store_phone,
       sale_date, sale_day_of_week, sale_quantity, sale_total_price
FROM loadable_sales
JOIN latest_customers c USING (customer_email)
JOIN latest_sellers e USING (seller_email)
JOIN latest_products p USING (product_name, product_brand)
JOIN latest_stores t USING (store_name, store_location)
JOIN sale_days USING (sale_date)
