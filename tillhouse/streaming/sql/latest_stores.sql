-- uses: stream_parse
SELECT min(seq) OVER same_key AS first_seq, seq AS last_seq, COLUMNS('^store_')
FROM stream_parse
WINDOW same_key AS (PARTITION BY store_name, store_location, if(store_name || store_location IS NULL, seq, NULL))
QUALIFY seq = max(seq) OVER same_key
