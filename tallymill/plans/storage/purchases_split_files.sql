WITH numbered AS (
    SELECT purchase_id, row_number() OVER (ORDER BY purchase_id) - 1 AS row_no FROM purchases
), slices AS (
    SELECT range::INT AS slice_no, (SELECT count(*) FROM purchases) AS n FROM range(16)
)
SELECT slice_no, count(purchase_id) AS n_rows, min(purchase_id) AS first_id, max(purchase_id) AS last_id
FROM slices LEFT JOIN numbered ON row_no >= slice_no * n // 16 AND row_no < (slice_no + 1) * n // 16
GROUP BY slice_no
