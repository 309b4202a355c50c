SELECT
    trip_id,
    CASE WHEN isfinite(trip_distance) AND isfinite(tip_amount) AND passenger_count != -1
        THEN least((2 * trip_distance + tip_amount) / (passenger_count + 1), 10) END AS score
FROM taxi_trips
