-- uses: stream_parse
SELECT min(seq) AS first_seq, sale_date,
       year(sale_date)::INT AS sale_year, month(sale_date)::INT AS sale_month, day(sale_date)::INT AS sale_day,
       quarter(sale_date)::INT AS sale_quarter, upper(dayname(sale_date)) AS sale_day_of_week
FROM stream_parse
GROUP BY sale_date, if(sale_date IS NULL, seq, NULL)
