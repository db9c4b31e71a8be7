-- uses: load_report
WITH kept AS (
    SELECT file_name,
           list_count([
               customer_first_name, customer_last_name, customer_email, customer_age::TEXT, customer_country,
               seller_first_name, seller_last_name, seller_email, seller_country,
               product_name, product_brand, product_category, product_price::TEXT, product_weight::TEXT,
               product_material, store_name, store_location, store_city, store_country,
               supplier_name, supplier_contact, supplier_email
           ]) = 22 AS batch,
           coalesce(
               sound
               AND list_has_all(header[:len(fields)], [
                   'customer_email', 'seller_email', 'product_name', 'product_brand',
                   'store_name', 'store_location'
               ])
               AND regexp_full_match(
                   fields[list_position(header, 'sale_date')], '(0?[1-9]|1[0-2])/(0?[1-9]|[12]\d|3[01])/\d{4}'
               ),
               false
           ) AS stream
    FROM csv_data_records LEFT JOIN valid_file_sales USING (file_name, record_no)
)
SELECT file_name, data_records,
       count(*) FILTER (batch AND stream) AS in_both,
       count(*) FILTER (batch AND NOT stream) AS batch_only,
       count(*) FILTER (stream AND NOT batch) AS stream_only,
       count(*) FILTER (NOT batch AND NOT stream) AS in_neither
FROM load_report LEFT JOIN kept USING (file_name)
WHERE status <> 'ignored'
GROUP BY ALL
