WITH pointers AS (
    SELECT 'wh_sales' AS child_table, child_column, id
    FROM wh_sales
    UNPIVOT INCLUDE NULLS (id FOR child_column IN (customer_id, seller_id, product_id, store_id, supplier_id))
    UNION ALL SELECT 'wh_pets', 'customer_id', customer_id FROM wh_pets
), parents AS (
    SELECT 'customer_id' AS parent_column, customer_id AS parent FROM wh_customers
    UNION ALL SELECT 'seller_id', seller_id FROM wh_sellers
    UNION ALL SELECT 'product_id', product_id FROM wh_products
    UNION ALL SELECT 'store_id', store_id FROM wh_stores
    UNION ALL SELECT 'supplier_id', supplier_id FROM wh_suppliers
), foreign_keys(child_table, child_column) AS (
    SELECT 'wh_sales', unnest(['customer_id', 'seller_id', 'product_id', 'store_id', 'supplier_id'])
    UNION ALL SELECT 'wh_pets', 'customer_id'
)
SELECT child_table, child_column, count(pointers.child_table) AS child_rows, child_rows - count(id) AS null_rows,
       count(id) - count(parent) AS orphan_rows,
       count(DISTINCT id) - count(DISTINCT parent) AS orphan_ids,
       count(id) = count(parent) AS passed
FROM foreign_keys
LEFT JOIN pointers USING (child_table, child_column)
LEFT JOIN parents ON parent_column = child_column AND parent = id
GROUP BY child_table, child_column
