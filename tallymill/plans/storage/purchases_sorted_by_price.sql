SELECT
    purchase_id,
    price,
    row_number() OVER (ORDER BY CASE WHEN NOT isnan(price) THEN price END NULLS LAST, purchase_id) AS row_no
FROM purchases
