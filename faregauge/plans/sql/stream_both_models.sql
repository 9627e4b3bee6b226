SELECT
    record_id, window_start, predicted_fare, deviation,
    avg(fare_amount) OVER (PARTITION BY window_start) AS avg_fare,
    intercept + hour_coef * hour(window_start) + minute_coef * minute(window_start) AS predicted_next_avg_fare
FROM scored_rides, trend_model
WHERE window_start + INTERVAL 5 MINUTE <= (SELECT max(event_time) FROM clean_rides) - INTERVAL 1 MINUTE
QUALIFY distance_km IS NOT NULL
