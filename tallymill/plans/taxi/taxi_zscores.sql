WITH finite AS (
    SELECT
        trip_id,
        CASE WHEN isfinite(trip_distance) THEN trip_distance END AS distance,
        CASE WHEN isfinite(fare_amount) THEN fare_amount END AS fare,
        CASE WHEN isfinite(total_amount) THEN total_amount END AS total
    FROM taxi_trips
)
SELECT
    trip_id,
    (distance - avg(distance) OVER ()) / nullif(stddev_pop(distance) OVER (), 0) AS distance_z,
    (fare - avg(fare) OVER ()) / nullif(stddev_pop(fare) OVER (), 0) AS fare_z,
    (total - avg(total) OVER ()) / nullif(stddev_pop(total) OVER (), 0) AS total_z
FROM finite
