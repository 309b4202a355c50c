WITH usable AS (
    SELECT * FROM kernel_points WHERE len(vec) = 10 AND len(list_filter(vec, lambda x: isfinite(x))) = 10
)
SELECT
    points.point_id,
    points.paired_id,
    list_distance(own.vec, partner.vec) AS distance,
    exp(-distance * distance / 18) AS similarity
FROM kernel_points AS points
LEFT JOIN usable AS own ON own.point_id = points.point_id
LEFT JOIN usable AS partner ON partner.point_id = points.paired_id
