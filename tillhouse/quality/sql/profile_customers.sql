SELECT customer_country, count(*) AS customer_count, avg(customer_age) AS avg_age,
       count(DISTINCT customer_pet_type) AS pet_types_count
FROM staged_sales
GROUP BY ALL
