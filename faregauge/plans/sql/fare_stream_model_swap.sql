WITH last_two AS (SELECT model_id FROM fare_models ORDER BY model_id DESC LIMIT 2)
SELECT
    line_id, model_id, trip_id,
    intercept + distance_coef * distance_km AS predicted_fare,
    abs(fare_amount - predicted_fare) AS deviation
FROM decoded_feed, fare_models
WHERE distance_km IS NOT NULL
    AND model_id = if(
        received_at::DATE = (SELECT min(received_at)::DATE FROM decoded_feed),
        (SELECT min(model_id) FROM last_two),
        (SELECT max(model_id) FROM last_two)
    )
