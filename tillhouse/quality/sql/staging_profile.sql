SELECT count(*) AS total_records,
       count(DISTINCT sale_customer_id) AS unique_customers,
       count(DISTINCT sale_seller_id) AS unique_sellers,
       count(DISTINCT sale_product_id) AS unique_products,
       count(DISTINCT store_name) AS unique_stores,
       count(DISTINCT supplier_name) AS unique_suppliers,
       count(*) - count(customer_first_name || customer_email) AS null_customer_count,
       count(*) - count(product_name || product_category) AS null_product_count
FROM staged_sales
