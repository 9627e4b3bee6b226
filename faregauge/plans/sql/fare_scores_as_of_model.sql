SELECT
    record_id, trip_id, model_id,
    intercept + distance_coef * distance_km AS predicted_fare,
    abs(fare_amount - predicted_fare) AS deviation
FROM clean_rides
LEFT JOIN fare_models ON epoch_us(saved_at) <= epoch_us(received_at)
WHERE distance_km IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY saved_at DESC, model_id DESC) = 1
