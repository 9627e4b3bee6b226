SELECT
    trip_id,
    count(*) AS n_records,
    count(DISTINCT (driver_id, distance_km, fare_amount, event_time)) AS n_versions,
    min(received_at) AS first_received,
    max(received_at) AS last_received,
    min(fare_amount) AS min_fare,
    max(fare_amount) AS max_fare
FROM clean_rides
WHERE trip_id <> ''
GROUP BY trip_id
HAVING n_records > 1
