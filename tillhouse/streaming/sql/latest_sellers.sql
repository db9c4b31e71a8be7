-- uses: stream_parse
SELECT min(seq) OVER same_key AS first_seq, seq AS last_seq, COLUMNS('^seller_')
FROM stream_parse
WINDOW same_key AS (PARTITION BY seller_email, if(seller_email IS NULL, seq, NULL))
QUALIFY seq = max(seq) OVER same_key
