SELECT supplier_country, count(DISTINCT supplier_name) AS supplier_count,
       count(DISTINCT product_category) AS categories_covered
FROM staged_sales
GROUP BY ALL
