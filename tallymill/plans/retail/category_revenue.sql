SELECT coalesce(sum(price * quantity) FILTER (isfinite(price)), 0) AS total, count(*) AS n_rows
FROM purchases
WHERE category = 'Electronics'
