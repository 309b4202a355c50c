SELECT
    nullif(category, '') AS category,
    count(*) AS n_rows,
    coalesce(sum(price * quantity) FILTER (isfinite(price)), 0) AS revenue
FROM purchases
GROUP BY 1
