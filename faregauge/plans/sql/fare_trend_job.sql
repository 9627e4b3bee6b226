SELECT
    window_start,
    window_start + INTERVAL 5 MINUTE AS window_end,
    avg(fare_amount) AS avg_fare,
    intercept + hour_coef * hour(window_start) + minute_coef * minute(window_start) AS predicted_next_avg_fare
FROM sliding_feed, fitted_trend_model
WHERE window_end <= (SELECT max(event_time) FROM decoded_feed) - INTERVAL 1 MINUTE
GROUP BY ALL
