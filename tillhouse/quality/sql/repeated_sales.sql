SELECT min(sale_id) AS first_sale_id, max(sale_id) AS last_sale_id, store_id, sale_date, count(*) AS copies,
       coalesce(sum(total_price) - total_price, 0)::DECIMAL(18, 2) AS excess_revenue
FROM wh_sales
GROUP BY customer_id, seller_id, product_id, store_id, supplier_id, sale_date, quantity, total_price, unit_price
HAVING count(*) > 1
