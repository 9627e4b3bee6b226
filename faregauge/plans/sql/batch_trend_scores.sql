SELECT
    window_start,
    window_start + INTERVAL 5 MINUTE AS window_end,
    count(*) AS n_rides,
    avg(fare_amount) AS avg_fare,
    intercept + hour_coef * hour(window_start) + minute_coef * minute(window_start) AS predicted_next_avg_fare
FROM sliding_rides, trend_model
GROUP BY ALL
