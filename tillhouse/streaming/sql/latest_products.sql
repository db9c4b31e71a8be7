-- uses: stream_parse
-- Product attributes come from the last message, the supplier from the first.
SELECT *
FROM (
    SELECT min(seq) AS first_seq, max(seq) AS last_seq
    FROM stream_parse
    GROUP BY product_name, product_brand, if(product_name || product_brand IS NULL, seq, NULL)
)
JOIN (SELECT seq AS last_seq, COLUMNS('^product_'), pet_category FROM stream_parse) USING (last_seq)
JOIN (SELECT seq AS first_seq, COLUMNS('^supplier_') FROM stream_parse) USING (first_seq)
