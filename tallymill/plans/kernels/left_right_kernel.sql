WITH l AS MATERIALIZED (
    FROM left_points WHERE len(vec) = 10 AND len(list_filter(vec, lambda x: isfinite(x))) = 10
), r AS MATERIALIZED (
    FROM right_points WHERE len(vec) = 10 AND len(list_filter(vec, lambda x: isfinite(x))) = 10
)
SELECT l.point_id AS left_id, r.point_id AS right_id, exp(-pow(list_distance(l.vec, r.vec), 2) / 18) AS kernel_value
FROM l, r
