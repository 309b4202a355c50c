WITH usable AS (
    SELECT * FROM kernel_points WHERE len(vec) = 10 AND len(list_filter(vec, lambda x: isfinite(x))) = 10
), numbered AS (
    SELECT point_id, vec, row_number() OVER (ORDER BY point_id) - 1 AS row_no FROM usable
), wanted AS (
    SELECT unnest(range(least(100, n))) AS landmark_no, n FROM (SELECT count(*) AS n FROM usable)
)
SELECT landmark_no::INT AS landmark_no, point_id, vec
FROM wanted JOIN numbered ON row_no = landmark_no * (n - 1) // greatest(least(100, n) - 1, 1)
