SELECT
    purchase_id,
    (if(category IS NULL, 0, dense_rank() OVER (ORDER BY category NULLS LAST)) - 1)::INT AS category_code,
    (if(country IS NULL, 0, dense_rank() OVER (ORDER BY country NULLS LAST)) - 1)::INT AS country_code
FROM purchases
