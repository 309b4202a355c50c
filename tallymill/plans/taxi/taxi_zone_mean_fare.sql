SELECT pickup_zone, count(*) AS n_trips, avg(fare_amount) FILTER (isfinite(fare_amount)) AS mean_fare
FROM taxi_trips
WHERE isfinite(trip_distance) AND trip_distance > 2
GROUP BY pickup_zone
