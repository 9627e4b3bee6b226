SELECT
    grain_minutes,
    time_bucket(to_minutes(grain_minutes), event_time) AS window_start,
    count(*) AS n_rides,
    count(fare_amount) AS n_fares,
    avg(fare_amount) AS avg_fare,
    min(fare_amount) AS min_fare,
    max(fare_amount) AS max_fare
FROM clean_rides, unnest([5, 60, 1440]) AS grains (grain_minutes)
WHERE event_time IS NOT NULL
GROUP BY ALL
