SELECT (customer_first_name || customer_last_name || customer_email || customer_age || customer_country) IS NULL
           AS no_customer,
       (seller_first_name || seller_last_name || seller_email || seller_country) IS NULL AS no_seller,
       (product_name || product_brand || product_category || product_price || product_weight || product_material)
           IS NULL AS no_product,
       (store_name || store_location || store_city || store_country) IS NULL AS no_store,
       (supplier_name || supplier_contact || supplier_email) IS NULL AS no_supplier,
       count(*) AS staged_rows,
       coalesce(sum(sale_total_price), 0)::DECIMAL(18, 2) AS revenue
FROM staged_sales
GROUP BY 1, 2, 3, 4, 5
