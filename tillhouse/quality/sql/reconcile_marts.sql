-- uses: product_quality_mart, category_revenue_mart, customer_sales_mart, customer_country_distribution
-- uses: store_sales_mart, store_geo_distribution, monthly_trends_mart, yearly_trends_mart
-- uses: supplier_sales_mart, supplier_country_distribution
WITH in_fact(scope, revenue) AS (
    SELECT 'all', sum(total_price) FROM wh_sales
    UNION ALL SELECT 'dated', sum(total_price) FROM wh_sales WHERE sale_date IS NOT NULL
    UNION ALL SELECT 'supplied', sum(total_price) FROM wh_sales WHERE supplier_id IS NOT NULL
), in_marts(mart, scope, revenue) AS (
    SELECT 'product_quality_mart', 'all', sum(total_revenue) FROM product_quality_mart
    UNION ALL SELECT 'category_revenue_mart', 'all', sum(category_revenue) FROM category_revenue_mart
    UNION ALL SELECT 'customer_sales_mart', 'all', sum(total_spent) FROM customer_sales_mart
    UNION ALL SELECT 'customer_country_distribution', 'all', sum(total_spent_by_country)
              FROM customer_country_distribution
    UNION ALL SELECT 'store_sales_mart', 'all', sum(total_revenue) FROM store_sales_mart
    UNION ALL SELECT 'store_geo_distribution', 'all', sum(total_revenue_by_location) FROM store_geo_distribution
    UNION ALL SELECT 'monthly_trends_mart', 'dated', sum(monthly_revenue) FROM monthly_trends_mart
    UNION ALL SELECT 'yearly_trends_mart', 'dated', sum(yearly_revenue) FROM yearly_trends_mart
    UNION ALL SELECT 'supplier_sales_mart', 'supplied', sum(total_revenue) FROM supplier_sales_mart
    UNION ALL SELECT 'supplier_country_distribution', 'supplied', sum(total_revenue_by_country)
              FROM supplier_country_distribution
)
SELECT mart,
       coalesce(in_fact.revenue, 0)::DECIMAL(18, 2) AS fact_revenue,
       coalesce(in_marts.revenue, 0)::DECIMAL(18, 2) AS mart_revenue,
       fact_revenue = mart_revenue AS passed
FROM in_marts JOIN in_fact USING (scope)
