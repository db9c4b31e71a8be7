WITH RECURSIVE marks AS (
    SELECT * FROM (
        SELECT customer_id, unnest([[email], [first_name, last_name, country, postal_code]]) AS mark
        FROM wh_customers
    )
    WHERE list_count(mark) = len(mark) AND NOT list_contains(mark, '')
), spokes AS (
    SELECT customer_id AS a, min(customer_id) OVER (PARTITION BY mark) AS b FROM marks
), links AS (
    SELECT a, b FROM spokes UNION SELECT b, a FROM spokes
), reached AS (
    SELECT customer_id, customer_id AS origin
    FROM wh_customers ANTI JOIN links ON a = customer_id AND b < a
    UNION
    SELECT b, origin FROM reached JOIN links ON a = customer_id WHERE b > origin
)
SELECT customer_id, group_id, count(*) OVER members AS group_size,
       coalesce(sum(spent) OVER members, 0)::DECIMAL(18, 2) AS group_spent
FROM (SELECT customer_id, min(origin) AS group_id FROM reached GROUP BY ALL)
LEFT JOIN (SELECT customer_id, sum(total_price) AS spent FROM wh_sales GROUP BY ALL) USING (customer_id)
WINDOW members AS (PARTITION BY group_id)
