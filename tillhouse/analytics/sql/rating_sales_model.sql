-- uses: product_sales_mart
WITH moments AS (
    SELECT category, count(*) AS n, avg(x) AS mean_x, avg(y) AS mean_y, avg(z) AS mean_z,
           n * sum(x * x) - sum(x) * sum(x) AS xx, n * sum(x * y) - sum(x) * sum(y) AS xy,
           n * sum(x * z) - sum(x) * sum(z) AS xz, n * sum(y * y) - sum(y) * sum(y) AS yy,
           n * sum(y * z) - sum(y) * sum(z) AS yz, n * sum(z * z) - sum(z) * sum(z) AS zz
    FROM (
        SELECT category, (rating * 10)::HUGEINT AS x, reviews::HUGEINT AS y, total_quantity::HUGEINT AS z
        FROM product_sales_mart
        WHERE reviews > 0
    )
    GROUP BY category
), solved AS (
    SELECT *, (xz * yy - yz * xy) / nullif(xx * yy - xy * xy, 0) AS per_tenth,
           (yz * xx - xz * xy) / nullif(xx * yy - xy * xy, 0) AS per_review
    FROM moments
)
SELECT category, n AS products, mean_z - per_tenth * mean_x - per_review * mean_y AS intercept,
       per_tenth * 10 AS rating_weight, per_review AS reviews_weight,
       (per_tenth * xz + per_review * yz) / nullif(zz, 0) AS r_squared
FROM solved
