WITH stored_keys AS (
    SELECT 'wh_customers' AS table_name, 'natural' AS key_kind,
           [first_name, last_name, email, age::TEXT, country] AS parts
    FROM wh_customers
    UNION ALL SELECT 'wh_pets', 'natural', [customer_id::TEXT, pet_name, pet_breed] FROM wh_pets
    UNION ALL SELECT 'wh_sellers', 'natural', [first_name, last_name, email, country] FROM wh_sellers
    UNION ALL SELECT 'wh_products', 'natural', [
        name, category, price::TEXT, weight::TEXT, color, size, brand, material, description,
        rating::TEXT, reviews::TEXT, release_date::TEXT, expiry_date::TEXT
    ] FROM wh_products
    UNION ALL SELECT 'wh_stores', 'natural', [name, location, city, country] FROM wh_stores
    UNION ALL SELECT 'wh_suppliers', 'natural', [name, contact, email] FROM wh_suppliers
    UNION ALL SELECT 'wh_customers', 'stream', [email] FROM wh_customers
    UNION ALL SELECT 'wh_sellers', 'stream', [email] FROM wh_sellers
    UNION ALL SELECT 'wh_products', 'stream', [name, brand] FROM wh_products
    UNION ALL SELECT 'wh_stores', 'stream', [name, location] FROM wh_stores
), counted AS (
    SELECT table_name, key_kind, list_count(parts) = len(parts) AS complete, count(*) AS n
    FROM stored_keys
    GROUP BY table_name, key_kind, parts
    UNION ALL SELECT unnest(['wh_customers', 'wh_sellers', 'wh_products', 'wh_stores']), 'stream', false, 0
    UNION ALL SELECT unnest(['wh_customers', 'wh_pets', 'wh_sellers', 'wh_products', 'wh_stores', 'wh_suppliers']),
                     'natural', false, 0
)
SELECT table_name, key_kind, sum(n)::BIGINT AS total_rows,
       sum(if(complete, 0, n))::BIGINT AS null_key_rows,
       count(*) FILTER (complete AND n > 1) AS duplicate_keys,
       sum(if(complete, n - 1, 0))::BIGINT AS surplus_rows,
       duplicate_keys = 0 AS passed
FROM counted
GROUP BY table_name, key_kind
