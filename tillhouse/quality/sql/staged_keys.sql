-- For each staged row and dimension, the parts of the natural key and the other attributes, as text.
SELECT 'customer' AS dimension,
       [customer_first_name, customer_last_name, customer_email, customer_age::TEXT, customer_country] AS parts,
       [customer_postal_code] AS rest
FROM staged_sales
UNION ALL
SELECT 'seller', [seller_first_name, seller_last_name, seller_email, seller_country], [seller_postal_code]
FROM staged_sales
UNION ALL
SELECT 'product',
       [product_name, product_category, product_price::TEXT, product_weight::TEXT, product_color, product_size,
        product_brand, product_material, product_description, product_rating::TEXT, product_reviews::TEXT,
        product_release_date::TEXT, product_expiry_date::TEXT],
       [pet_category]
FROM staged_sales
UNION ALL
SELECT 'store', [store_name, store_location, store_city, store_country], [store_state, store_phone, store_email]
FROM staged_sales
UNION ALL
SELECT 'supplier', [supplier_name, supplier_contact, supplier_email],
       [supplier_phone, supplier_address, supplier_city, supplier_country]
FROM staged_sales
