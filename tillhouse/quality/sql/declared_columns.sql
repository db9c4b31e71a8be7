-- The staging columns: position, name, type, declared text length, and whether the star requires them.
SELECT * FROM (VALUES
    (1, 'id', 'bigint', NULL, false),
    (2, 'customer_first_name', 'string', 100, true),
    (3, 'customer_last_name', 'string', 100, true),
    (4, 'customer_age', 'int', NULL, false),
    (5, 'customer_email', 'string', 150, true),
    (6, 'customer_country', 'string', 100, false),
    (7, 'customer_postal_code', 'string', 20, false),
    (8, 'customer_pet_type', 'string', 50, false),
    (9, 'customer_pet_name', 'string', 100, true),
    (10, 'customer_pet_breed', 'string', 100, false),
    (11, 'seller_first_name', 'string', 100, true),
    (12, 'seller_last_name', 'string', 100, true),
    (13, 'seller_email', 'string', 150, true),
    (14, 'seller_country', 'string', 100, false),
    (15, 'seller_postal_code', 'string', 20, false),
    (16, 'product_name', 'string', 200, true),
    (17, 'product_category', 'string', 100, false),
    (18, 'product_price', 'decimal(10,2)', NULL, false),
    (19, 'product_quantity', 'int', NULL, false),
    (20, 'sale_date', 'date', NULL, true),
    (21, 'sale_customer_id', 'bigint', NULL, false),
    (22, 'sale_seller_id', 'bigint', NULL, false),
    (23, 'sale_product_id', 'bigint', NULL, false),
    (24, 'sale_quantity', 'int', NULL, true),
    (25, 'sale_total_price', 'decimal(10,2)', NULL, true),
    (26, 'store_name', 'string', 200, true),
    (27, 'store_location', 'string', 100, false),
    (28, 'store_city', 'string', 100, false),
    (29, 'store_state', 'string', 100, false),
    (30, 'store_country', 'string', 100, false),
    (31, 'store_phone', 'string', 50, false),
    (32, 'store_email', 'string', 150, false),
    (33, 'pet_category', 'string', 50, false),
    (34, 'product_weight', 'decimal(10,2)', NULL, false),
    (35, 'product_color', 'string', 50, false),
    (36, 'product_size', 'string', 50, false),
    (37, 'product_brand', 'string', 100, false),
    (38, 'product_material', 'string', 100, false),
    (39, 'product_description', 'string', NULL, false),
    (40, 'product_rating', 'decimal(3,1)', NULL, false),
    (41, 'product_reviews', 'int', NULL, false),
    (42, 'product_release_date', 'date', NULL, false),
    (43, 'product_expiry_date', 'date', NULL, false),
    (44, 'supplier_name', 'string', 200, true),
    (45, 'supplier_contact', 'string', 100, false),
    (46, 'supplier_email', 'string', 150, true),
    (47, 'supplier_phone', 'string', 50, false),
    (48, 'supplier_address', 'string', NULL, false),
    (49, 'supplier_city', 'string', 100, false),
    (50, 'supplier_country', 'string', 100, false)
) AS declared(place, column_name, kind, length_limit, required)
