-- uses: message_values
SELECT seq,
       v['id']::BIGINT AS id,
       v['customer_first_name'] AS customer_first_name,
       v['customer_last_name'] AS customer_last_name,
       v['customer_age']::INT AS customer_age,
       v['customer_email'] AS customer_email,
       v['customer_country'] AS customer_country,
       v['customer_postal_code'] AS customer_postal_code,
       v['customer_pet_type'] AS customer_pet_type,
       v['customer_pet_name'] AS customer_pet_name,
       v['customer_pet_breed'] AS customer_pet_breed,
       v['seller_first_name'] AS seller_first_name,
       v['seller_last_name'] AS seller_last_name,
       v['seller_email'] AS seller_email,
       v['seller_country'] AS seller_country,
       v['seller_postal_code'] AS seller_postal_code,
       v['product_name'] AS product_name,
       v['product_category'] AS product_category,
       v['product_price']::DECIMAL(10, 2) AS product_price,
       v['product_quantity']::INT AS product_quantity,
       v['sale_date']::DATE AS sale_date,
       v['sale_customer_id']::BIGINT AS sale_customer_id,
       v['sale_seller_id']::BIGINT AS sale_seller_id,
       v['sale_product_id']::BIGINT AS sale_product_id,
       v['sale_quantity']::INT AS sale_quantity,
       v['sale_total_price']::DECIMAL(10, 2) AS sale_total_price,
       v['store_name'] AS store_name,
       v['store_location'] AS store_location,
       v['store_city'] AS store_city,
       v['store_state'] AS store_state,
       v['store_country'] AS store_country,
       v['store_phone'] AS store_phone,
       v['store_email'] AS store_email,
       v['pet_category'] AS pet_category,
       v['product_weight']::DECIMAL(10, 2) AS product_weight,
       v['product_color'] AS product_color,
       v['product_size'] AS product_size,
       v['product_brand'] AS product_brand,
       v['product_material'] AS product_material,
       v['product_description'] AS product_description,
       v['product_rating']::DECIMAL(3, 1) AS product_rating,
       v['product_reviews']::INT AS product_reviews,
       v['product_release_date']::DATE AS product_release_date,
       v['product_expiry_date']::DATE AS product_expiry_date,
       v['supplier_name'] AS supplier_name,
       v['supplier_contact'] AS supplier_contact,
       v['supplier_email'] AS supplier_email,
       v['supplier_phone'] AS supplier_phone,
       v['supplier_address'] AS supplier_address,
       v['supplier_city'] AS supplier_city,
       v['supplier_country'] AS supplier_country
FROM well_formed_messages
LEFT JOIN (SELECT seq, map(list(column_name), list(reading)) AS v FROM message_values GROUP BY seq) USING (seq)
