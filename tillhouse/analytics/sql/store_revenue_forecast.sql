WITH monthly AS (
    SELECT store_id, year(sale_date) * 12 + month(sale_date) - 1 AS t, sum(total_price) AS revenue
    FROM wh_sales
    WHERE store_id IS NOT NULL AND sale_date IS NOT NULL
    GROUP BY ALL
), history AS (
    SELECT store_id, t, coalesce(revenue, 0)::DOUBLE AS revenue
    FROM (
        SELECT store_id, unnest((SELECT generate_series(min(t), max(t)) FROM monthly)) AS t
        FROM (SELECT DISTINCT store_id FROM monthly)
    ) LEFT JOIN monthly USING (store_id, t)
), fits AS (
    SELECT store_id, avg(revenue) AS mean, avg(t) AS middle, max(t) AS latest,
           if(count(*) > 1, regr_slope(revenue, t), 0) AS slope
    FROM history
    GROUP BY store_id
), effects AS (
    SELECT store_id, t % 12 AS season, avg(revenue - mean - slope * (t - middle)) AS effect
    FROM history JOIN fits USING (store_id)
    GROUP BY ALL
)
SELECT ahead.store_id, printf('%04d-%02d', t // 12, t % 12 + 1) AS year_month,
       mean + slope * (t - middle) AS trend,
       trend + coalesce(effect, 0) AS forecast_revenue
FROM (SELECT *, unnest(generate_series(latest + 1, latest + 12)) AS t FROM fits) ahead
LEFT JOIN effects ON effects.store_id = ahead.store_id AND season = t % 12
