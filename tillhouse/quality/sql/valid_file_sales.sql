-- uses: csv_rejects
-- The typed records of the sales files that have no invalid record.
SELECT file_name, record_no,
       TRY_CAST(fields[1] AS BIGINT) AS id,
       fields[2] AS customer_first_name,
       fields[3] AS customer_last_name,
       TRY_CAST(fields[4] AS INT) AS customer_age,
       fields[5] AS customer_email,
       fields[6] AS customer_country,
       fields[7] AS customer_postal_code,
       fields[8] AS customer_pet_type,
       fields[9] AS customer_pet_name,
       fields[10] AS customer_pet_breed,
       fields[11] AS seller_first_name,
       fields[12] AS seller_last_name,
       fields[13] AS seller_email,
       fields[14] AS seller_country,
       fields[15] AS seller_postal_code,
       fields[16] AS product_name,
       fields[17] AS product_category,
       TRY_CAST(fields[18] AS DECIMAL(10, 2)) AS product_price,
       TRY_CAST(fields[19] AS INT) AS product_quantity,
       try_strptime(fields[20], ['%m/%d/%Y', '%Y-%m-%d'])::DATE AS sale_date,
       TRY_CAST(fields[21] AS BIGINT) AS sale_customer_id,
       TRY_CAST(fields[22] AS BIGINT) AS sale_seller_id,
       TRY_CAST(fields[23] AS BIGINT) AS sale_product_id,
       TRY_CAST(fields[24] AS INT) AS sale_quantity,
       TRY_CAST(fields[25] AS DECIMAL(10, 2)) AS sale_total_price,
       fields[26] AS store_name,
       fields[27] AS store_location,
       fields[28] AS store_city,
       fields[29] AS store_state,
       fields[30] AS store_country,
       fields[31] AS store_phone,
       fields[32] AS store_email,
       fields[33] AS pet_category,
       TRY_CAST(fields[34] AS DECIMAL(10, 2)) AS product_weight,
       fields[35] AS product_color,
       fields[36] AS product_size,
       fields[37] AS product_brand,
       fields[38] AS product_material,
       fields[39] AS product_description,
       TRY_CAST(fields[40] AS DECIMAL(3, 1)) AS product_rating,
       TRY_CAST(fields[41] AS INT) AS product_reviews,
       try_strptime(fields[42], ['%m/%d/%Y', '%Y-%m-%d'])::DATE AS product_release_date,
       try_strptime(fields[43], ['%m/%d/%Y', '%Y-%m-%d'])::DATE AS product_expiry_date,
       fields[44] AS supplier_name,
       fields[45] AS supplier_contact,
       fields[46] AS supplier_email,
       fields[47] AS supplier_phone,
       fields[48] AS supplier_address,
       fields[49] AS supplier_city,
       fields[50] AS supplier_country
FROM csv_data_records ANTI JOIN csv_rejects USING (file_name)
WHERE in_sales_file
