SELECT record_id, trip_id, fare_amount, predicted_fare, deviation
FROM scored_rides
WHERE distance_km IS NOT NULL
QUALIFY coalesce(trip_id, '') = '' OR row_number() OVER (PARTITION BY trip_id ORDER BY received_at, record_id) = 1
