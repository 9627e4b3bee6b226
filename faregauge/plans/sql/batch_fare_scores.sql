SELECT
    record_id, trip_id, driver_id, distance_km, fare_amount,
    intercept + distance_coef * distance_km AS predicted_fare,
    abs(fare_amount - predicted_fare) AS deviation
FROM clean_rides, fitted_fare_model
WHERE distance_km IS NOT NULL
