SELECT line_id, trip_id, driver_id, distance_km, fare_amount, ride_timestamp, event_time FROM decoded_feed
