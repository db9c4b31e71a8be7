-- uses: looked_up_sales
SELECT seq,
       concat_ws(',', if(customer_id IS NULL, 'customer', NULL), if(seller_id IS NULL, 'seller', NULL),
                 if(product_id IS NULL, 'product', NULL), if(store_id IS NULL, 'store', NULL)) AS missing,
       (customer_id IS NOT NULL OR EXISTS (FROM staged_sales s WHERE s.customer_email = m.customer_email))
       AND (seller_id IS NOT NULL OR EXISTS (FROM staged_sales s WHERE s.seller_email = m.seller_email))
       AND (product_id IS NOT NULL OR EXISTS (
           FROM staged_sales s WHERE s.product_name = m.product_name AND s.product_brand = m.product_brand
       ))
       AND (store_id IS NOT NULL OR EXISTS (
           FROM staged_sales s WHERE s.store_name = m.store_name AND s.store_location = m.store_location
       )) AS released,
       sale_date, sale_total_price
FROM looked_up_sales m
WHERE missing <> ''
