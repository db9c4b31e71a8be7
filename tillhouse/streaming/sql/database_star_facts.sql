-- uses: stream_parse, check_lengths
-- The facts of the streaming star in a database, without their generated ids.
WITH texts AS (
    UNPIVOT (SELECT seq, COLUMNS(* EXCLUDE seq)::VARCHAR FROM stream_parse)
    ON COLUMNS(* EXCLUDE seq) INTO NAME column_name VALUE content
), fitting AS (
    FROM stream_parse ANTI JOIN (
        FROM texts JOIN check_lengths USING (column_name)
        WHERE length(content) > if(
            column_name SIMILAR TO '.*_email|(product|store|supplier)_name|store_location|supplier_contact',
            255, length_limit)
    ) USING (seq)
)
SELECT customer_email,
       first(customer_postal_code) OVER customer AS customer_postal_code,
       first(customer_pet_name) OVER customer AS customer_pet_name,
       seller_email, first(seller_last_name) OVER (PARTITION BY seller_email ORDER BY seq DESC) AS seller_last_name,
       product_name, product_brand,
       first(product_price) OVER product AS product_price, first(product_size) OVER product AS product_size,
       first(supplier_name) OVER (PARTITION BY product_name, product_brand ORDER BY seq) AS supplier_name,
       store_name, store_location,
       first(store_state) OVER store AS store_state, first(store_phone) OVER store AS store_phone,
       sale_date, upper(dayname(sale_date)) AS sale_day_of_week, sale_quantity, sale_total_price
FROM fitting
WINDOW customer AS (PARTITION BY customer_email ORDER BY seq DESC),
       product AS (PARTITION BY product_name, product_brand ORDER BY seq DESC),
       store AS (PARTITION BY store_name, store_location ORDER BY seq DESC)
QUALIFY customer_email || seller_email || product_name || product_brand || store_name || store_location || sale_date
    IS NOT NULL
