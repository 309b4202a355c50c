SELECT category, avg(score) AS score_mean, coalesce(sum(score), 0) AS score_sum, count(score) AS score_count
FROM (
    SELECT
        category,
        CASE WHEN isfinite(price) AND price >= 0 AND quantity >= 0 THEN sqrt(price) * ln(1 + quantity) END AS score
    FROM purchases
    WHERE category IS NOT NULL
)
GROUP BY category
