WITH training_error AS (
    SELECT 3 * sqrt(avg((fare_amount - intercept - distance_coef * distance_km) ^ 2)) AS threshold
    FROM typed_history, fitted_fare_model
)
SELECT
    record_id, trip_id, driver_id, fare_amount,
    intercept + distance_coef * distance_km AS predicted_fare,
    abs(fare_amount - predicted_fare) AS deviation,
    threshold,
    if(fare_amount > predicted_fare, 'over', 'under') AS direction
FROM clean_rides, fitted_fare_model, training_error
WHERE deviation > threshold
