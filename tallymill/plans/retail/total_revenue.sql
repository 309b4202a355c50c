SELECT coalesce(sum(price * quantity) FILTER (isfinite(price)), 0) AS total_revenue, count(*) AS total_rows
FROM purchases
