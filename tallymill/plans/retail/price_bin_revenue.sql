SELECT
    category,
    CASE WHEN price <= 50 THEN 'low' WHEN price <= 200 THEN 'mid' WHEN price <= 500 THEN 'high' ELSE 'premium' END
        AS price_bin,
    coalesce(sum(price * quantity), 0) AS revenue_sum,
    avg(price * quantity) AS revenue_mean,
    count(quantity) AS revenue_count,
    coalesce(sum(quantity), 0)::BIGINT AS quantity_sum
FROM purchases
WHERE category IS NOT NULL AND isfinite(price) AND price > 0 AND price <= 1000
GROUP BY ALL
