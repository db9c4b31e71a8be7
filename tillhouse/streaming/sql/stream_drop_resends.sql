-- uses: stream_parse
SELECT seq, copies, customer_email, sale_date, sale_quantity, sale_total_price
FROM (SELECT min(seq) AS seq, count(*) AS copies FROM well_formed_messages GROUP BY payload)
JOIN stream_parse USING (seq)
