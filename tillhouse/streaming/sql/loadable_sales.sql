-- uses: stream_parse
SELECT *
FROM stream_parse
WHERE COLUMNS('^(customer_email|seller_email|product_name|product_brand|store_name|store_location|sale_date)$')
    IS NOT NULL
