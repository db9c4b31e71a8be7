-- uses: staged_keys
SELECT dimension,
       count(*) FILTER (complete) AS complete_keys,
       count(*) FILTER (complete AND variants > 1) AS conflicting_keys,
       sum(if(complete, variants - 1, 0))::BIGINT AS surplus_variants,
       sum(if(complete AND variants > 1, n, 0))::BIGINT AS affected_rows
FROM (
    SELECT dimension, list_count(parts) = len(parts) AS complete, count(DISTINCT rest) AS variants, count(*) AS n
    FROM staged_keys
    GROUP BY dimension, parts
) RIGHT JOIN unnest(['customer', 'seller', 'product', 'store', 'supplier']) AS reported(dimension) USING (dimension)
GROUP BY dimension
