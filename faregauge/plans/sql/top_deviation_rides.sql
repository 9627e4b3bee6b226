SELECT
    event_time::DATE AS ride_date,
    (row_number() OVER (PARTITION BY ride_date ORDER BY deviation DESC, record_id))::INTEGER AS rank_no,
    record_id, trip_id, driver_id, fare_amount, predicted_fare, deviation
FROM scored_rides
WHERE event_time IS NOT NULL AND deviation IS NOT NULL
QUALIFY rank_no <= 20
