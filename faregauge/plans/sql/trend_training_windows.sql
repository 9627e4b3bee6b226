SELECT
    window_start,
    window_start + INTERVAL 5 MINUTE AS window_end,
    count(*) AS n_rides,
    avg(fare_amount) AS avg_fare,
    hour(window_start)::INTEGER AS hour_of_day,
    minute(window_start)::INTEGER AS minute_of_hour,
    [hour_of_day, minute_of_hour]::DOUBLE[] AS features
FROM (SELECT *, time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start FROM typed_history)
WHERE event_time IS NOT NULL
GROUP BY window_start
