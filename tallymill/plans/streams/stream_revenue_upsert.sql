SELECT
    sold_at::DATE AS sale_day,
    category,
    count(*) AS n_rows,
    coalesce(sum(price * quantity) FILTER (isfinite(price)), 0) AS revenue_sum,
    avg(price * quantity) FILTER (isfinite(price)) AS revenue_mean
FROM purchases
GROUP BY ALL
