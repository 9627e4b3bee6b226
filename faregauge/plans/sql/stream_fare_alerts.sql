SELECT
    line_id, received_at, trip_id, driver_id, fare_amount,
    intercept + distance_coef * distance_km AS predicted_fare,
    abs(fare_amount - predicted_fare) AS deviation,
    if(fare_amount > predicted_fare, 'over', 'under') AS direction
FROM decoded_feed, fare_model
WHERE deviation > 20
