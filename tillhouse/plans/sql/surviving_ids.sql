-- Every row of the fact's five dimensions with the smallest id among the rows that it repeats.
SELECT 'wh_customers' AS table_name, customer_id AS row_id,
       min(customer_id) OVER (PARTITION BY first_name, last_name, email, age, country,
           if(first_name || last_name || email || age || country IS NULL, postal_code, NULL)) AS survivor
FROM wh_customers
UNION ALL
SELECT 'wh_sellers', seller_id,
       min(seller_id) OVER (PARTITION BY first_name, last_name, email, country,
           if(first_name || last_name || email || country IS NULL, postal_code, NULL))
FROM wh_sellers
UNION ALL
SELECT 'wh_products', product_id,
       min(product_id) OVER (PARTITION BY name, category, price, weight, color, size, brand, material, description,
           rating, reviews, release_date, expiry_date,
           if(name || category || price || weight || color || size || brand || material || description || rating
               || reviews || release_date || expiry_date IS NULL, pet_category, NULL))
FROM wh_products
UNION ALL
SELECT 'wh_stores', store_id,
       min(store_id) OVER (PARTITION BY name, location, city, country,
           if(name || location || city || country IS NULL, [state, phone, email], NULL))
FROM wh_stores
UNION ALL
SELECT 'wh_suppliers', supplier_id,
       min(supplier_id) OVER (PARTITION BY name, contact, email,
           if(name || contact || email IS NULL, [phone, address, city, country], NULL))
FROM wh_suppliers
