-- The product dimension of a new star: one row per complete natural key and per variant of an incomplete one.
SELECT DISTINCT product_name, product_brand, product_category, product_price, product_weight, product_material,
       product_color, product_size, product_description, product_rating, product_reviews,
       product_release_date, product_expiry_date,
       CASE WHEN (product_name || product_brand || product_category || product_price || product_weight
                  || product_material || product_color || product_size || product_description || product_rating
                  || product_reviews || product_release_date || product_expiry_date) IS NULL
            THEN pet_category END AS pet_category
FROM staged_sales
