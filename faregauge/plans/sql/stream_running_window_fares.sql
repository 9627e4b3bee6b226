SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, count(*) AS n_rides, avg(fare_amount) AS avg_fare
FROM sliding_feed
GROUP BY window_start
