-- uses: latest_customers
WITH starting AS (
    SELECT * FROM wh_customers
    WHERE email IS NOT NULL
    QUALIFY customer_id = max(customer_id) OVER (PARTITION BY email)
)
SELECT email, customer_id AS warehouse_id, first_name, last_name, age, country, postal_code,
       NULL::BIGINT AS last_seq, 'kept' AS action
FROM starting ANTI JOIN latest_customers ON customer_email = email
UNION ALL
SELECT customer_email, customer_id, customer_first_name, customer_last_name, customer_age, customer_country,
       customer_postal_code, last_seq, if(customer_id IS NULL, 'inserted', 'updated')
FROM latest_customers LEFT JOIN starting ON customer_email = email
WHERE customer_email IS NOT NULL
