SELECT
    time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
    count(*) AS n_rides,
    avg(fare_amount) AS avg_fare,
    max(received_at)::DATE AS last_load
FROM clean_rides
WHERE event_time IS NOT NULL
GROUP BY ALL
