SELECT
    trip_id,
    fare_amount,
    tip_amount,
    total_amount,
    CASE WHEN isfinite(tip_amount) AND isfinite(total_amount) AND total_amount != 0
        THEN tip_amount / total_amount * 100 ELSE 0 END AS tip_percentage
FROM taxi_trips
