-- uses: staged_keys
WITH stored AS (
    SELECT 'wh_customers' AS table_name, customer_id AS id,
           [first_name, last_name, email, age::TEXT, country] AS parts
    FROM wh_customers
    UNION ALL SELECT 'wh_pets', pet_id, [customer_id::TEXT, pet_name, pet_breed] FROM wh_pets
    UNION ALL SELECT 'wh_sellers', seller_id, [first_name, last_name, email, country] FROM wh_sellers
    UNION ALL SELECT 'wh_products', product_id, [
        name, category, price::TEXT, weight::TEXT, color, size, brand, material, description,
        rating::TEXT, reviews::TEXT, release_date::TEXT, expiry_date::TEXT
    ] FROM wh_products
    UNION ALL SELECT 'wh_stores', store_id, [name, location, city, country] FROM wh_stores
    UNION ALL SELECT 'wh_suppliers', supplier_id, [name, contact, email] FROM wh_suppliers
), pets AS (
    SELECT to_json([
               customer_first_name, customer_last_name, customer_email, customer_age::TEXT, customer_country
           ])::TEXT AS owner_key,
           customer_pet_name, customer_pet_breed
    FROM staged_sales
), delivered AS (
    SELECT 'wh_' || dimension || 's' AS table_name, parts FROM staged_keys
    UNION
    -- A new owner has no id yet, so their key stands in for it.
    SELECT 'wh_pets', [coalesce(owner_id::TEXT, owner_key), customer_pet_name, customer_pet_breed]
    FROM pets LEFT JOIN (
        SELECT to_json(parts)::TEXT AS owner_key, min(id) AS owner_id
        FROM stored
        WHERE table_name = 'wh_customers'
        GROUP BY 1
    ) USING (owner_key)
), events AS (
    SELECT table_name, 'before' AS what FROM stored
    UNION ALL SELECT table_name, 'added' FROM (FROM delivered EXCEPT SELECT table_name, parts FROM stored)
    UNION ALL SELECT table_name, 'used' FROM (FROM delivered INTERSECT SELECT table_name, parts FROM stored)
    UNION ALL SELECT 'wh_sales', 'before' FROM wh_sales
    UNION ALL SELECT 'wh_sales', 'added' FROM staged_sales
)
SELECT table_name,
       count(*) FILTER (what = 'before') AS rows_before,
       count(*) FILTER (what = 'added') AS rows_added,
       rows_before + rows_added AS rows_after,
       count(*) FILTER (what = 'used') AS old_rows_used
FROM events RIGHT JOIN unnest([
    'wh_customers', 'wh_pets', 'wh_sellers', 'wh_products', 'wh_stores', 'wh_suppliers', 'wh_sales'
]) AS reported(table_name) USING (table_name)
GROUP BY table_name
