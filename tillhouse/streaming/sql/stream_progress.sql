-- uses: loadable_sales
SELECT make_timestamp(epoch_us(sent_at))::DATE AS sent_day,
       count(*) AS messages,
       count(*) - count(parsed.seq) AS malformed,
       count(loadable.seq) AS loadable,
       count(parsed.seq) - count(loadable.seq) AS incomplete,
       min(sent.seq) AS first_seq,
       max(sent.seq) AS last_seq
FROM sale_messages sent
LEFT JOIN stream_parse parsed ON parsed.seq = sent.seq
LEFT JOIN loadable_sales loadable ON loadable.seq = sent.seq
GROUP BY 1
