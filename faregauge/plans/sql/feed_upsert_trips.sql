SELECT trip_id, driver_id, distance_km, fare_amount, event_time, received_at, origin
FROM (
    SELECT *, 'rides' AS origin FROM clean_rides
    UNION ALL BY NAME
    SELECT *, 'ride_feed' AS origin FROM decoded_feed
)
WHERE trip_id <> ''
QUALIFY 1 = row_number() OVER (
    PARTITION BY trip_id ORDER BY received_at DESC, origin = 'ride_feed' DESC, coalesce(line_id, record_id) DESC
)
