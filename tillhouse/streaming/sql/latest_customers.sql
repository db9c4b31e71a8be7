-- uses: stream_parse
SELECT min(seq) OVER same_key AS first_seq, seq AS last_seq, COLUMNS('^customer_')
FROM stream_parse
WINDOW same_key AS (PARTITION BY customer_email, if(customer_email IS NULL, seq, NULL))
QUALIFY seq = max(seq) OVER same_key
