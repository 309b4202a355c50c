WITH usable AS (
    SELECT * FROM kernel_points WHERE len(vec) = 10 AND len(list_filter(vec, lambda x: isfinite(x))) = 10
)
SELECT
    set_id,
    a.point_id AS left_id,
    b.point_id AS right_id,
    exp(-pow(list_distance(a.vec, b.vec), 2) / 18) AS kernel_value
FROM usable AS a JOIN usable AS b USING (set_id)
WHERE a.point_id <= b.point_id
