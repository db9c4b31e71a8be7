-- uses: surviving_ids
WITH pointers AS (
    UNPIVOT (SELECT sale_id, COLUMNS('^(customer|seller|product|store|supplier)_id$') AS "wh_\1s" FROM wh_sales)
    ON COLUMNS(* EXCLUDE sale_id) INTO NAME table_name VALUE row_id
), facts AS (
    SELECT sale_id, bool_or(survivor IS NULL) AS orphan, bool_or(survivor != row_id) AS moved,
           max(survivor) FILTER (table_name = 'wh_customers') AS customer_id
    FROM pointers LEFT JOIN surviving_ids USING (table_name, row_id)
    GROUP BY sale_id
), pets AS (
    SELECT pet_id, customer_id, survivor AS owner,
           min(pet_id) OVER (PARTITION BY survivor, customer_id IS NULL, pet_name, pet_breed,
               if(survivor || pet_name || pet_breed IS NULL, pet_type, NULL)) AS oldest
    FROM wh_pets LEFT JOIN surviving_ids ON table_name = 'wh_customers' AND row_id = customer_id
)
SELECT table_name, row_id, 'merged' AS action, survivor AS merged_into, NULL::BIGINT AS new_customer_id
FROM surviving_ids WHERE survivor != row_id
UNION ALL
SELECT 'wh_sales', sale_id, if(orphan, 'quarantined', 'repointed'), NULL, if(orphan, NULL, customer_id)
FROM facts WHERE orphan OR moved
UNION ALL
SELECT 'wh_pets', pet_id,
       CASE WHEN customer_id IS NOT NULL AND owner IS NULL THEN 'quarantined'
            WHEN oldest != pet_id THEN 'merged' WHEN owner != customer_id THEN 'repointed' END AS action,
       if(action = 'merged', oldest, NULL), if(action = 'repointed', owner, NULL)
FROM pets WHERE action IS NOT NULL
