-- uses: product_ratings_mart
SELECT unnest([DATE '2025-01-15', DATE '2025-01-31']) AS created_date, 202501 AS load_month, *
FROM product_ratings_mart
