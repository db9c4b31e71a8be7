-- uses: top_10_products, category_revenue_mart, product_ratings_mart, top_10_customers
-- uses: customer_country_distribution, yearly_trends_mart, monthly_comparison_mart, top_5_stores
-- uses: store_geo_distribution, top_5_suppliers, supplier_country_distribution, highest_rated_products
-- uses: lowest_rated_products, most_reviewed_products, correlation_analysis_mart
SELECT mart, unnest(['primary', 'secondary']) AS target, row_count
FROM (
    SELECT 'top_10_products' AS mart, count(*) AS row_count FROM top_10_products
    UNION ALL SELECT 'category_revenue_mart', count(*) FROM category_revenue_mart
    UNION ALL SELECT 'product_ratings_mart', count(*) FROM product_ratings_mart
    UNION ALL SELECT 'customer_sales_mart', count(*) FROM customer_sales_mart
    UNION ALL SELECT 'top_10_customers', count(*) FROM top_10_customers
    UNION ALL SELECT 'customer_country_distribution', count(*) FROM customer_country_distribution
    UNION ALL SELECT 'monthly_trends_mart', count(*) FROM monthly_trends_mart
    UNION ALL SELECT 'yearly_trends_mart', count(*) FROM yearly_trends_mart
    UNION ALL SELECT 'monthly_comparison_mart', count(*) FROM monthly_comparison_mart
    UNION ALL SELECT 'store_sales_mart', count(*) FROM store_sales_mart
    UNION ALL SELECT 'top_5_stores', count(*) FROM top_5_stores
    UNION ALL SELECT 'store_geo_distribution', count(*) FROM store_geo_distribution
    UNION ALL SELECT 'supplier_sales_mart', count(*) FROM supplier_sales_mart
    UNION ALL SELECT 'top_5_suppliers', count(*) FROM top_5_suppliers
    UNION ALL SELECT 'supplier_country_distribution', count(*) FROM supplier_country_distribution
    UNION ALL SELECT 'product_quality_mart', count(*) FROM product_quality_mart
    UNION ALL SELECT 'highest_rated_products', count(*) FROM highest_rated_products
    UNION ALL SELECT 'lowest_rated_products', count(*) FROM lowest_rated_products
    UNION ALL SELECT 'most_reviewed_products', count(*) FROM most_reviewed_products
    UNION ALL SELECT 'correlation_analysis_mart', count(*) FROM correlation_analysis_mart
)
