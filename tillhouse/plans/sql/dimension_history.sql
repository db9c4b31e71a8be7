-- uses: stream_parse
WITH sightings AS (
    SELECT 'customer' AS dimension, [customer_email] AS key, seq, sale_total_price,
           to_json(struct_pack(*COLUMNS('^customer_(first_name|last_name|age|email|country|postal_code)$'))) AS now
    FROM stream_parse
    UNION ALL
    SELECT 'seller', [seller_email], seq, sale_total_price, to_json(struct_pack(*COLUMNS('^seller_'))) FROM stream_parse
    UNION ALL
    SELECT 'product', [product_name, product_brand], seq, sale_total_price,
           to_json(struct_pack(*COLUMNS('^(product_[^q]|pet_category)')))
    FROM stream_parse
    UNION ALL
    SELECT 'store', [store_name, store_location], seq, sale_total_price, to_json(struct_pack(*COLUMNS('^store_')))
    FROM stream_parse
), numbered AS (
    SELECT *, min(seq) OVER by_key AS first_seq, count_if(now IS DISTINCT FROM earlier) OVER by_key AS version_no
    FROM (
        SELECT *, lag(now) OVER (PARTITION BY dimension, key ORDER BY seq) AS earlier
        FROM sightings WHERE list_count(key) = len(key)
    )
    WINDOW by_key AS (PARTITION BY dimension, key ORDER BY seq)
)
SELECT dimension, first_seq, version_no::BIGINT AS version_no, min(seq) AS valid_from_seq,
       lead(min(seq)) OVER (PARTITION BY dimension, first_seq ORDER BY version_no) AS valid_to_seq,
       first(if(earlier IS NULL, NULL,
                array_to_string(
                    [name FOR name IN json_keys(now) IF (now ->> name) IS DISTINCT FROM (earlier ->> name)], ','))
             ORDER BY seq) AS changed,
       count(*) AS messages, coalesce(sum(sale_total_price), 0) AS revenue
FROM numbered
GROUP BY dimension, first_seq, numbered.version_no
