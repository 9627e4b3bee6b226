SELECT
    window_start,
    window_start + INTERVAL 5 MINUTE AS window_end,
    count(*) AS n_rides,
    count(residual) AS n_scored,
    avg(residual) AS bias,
    sqrt(avg(residual ^ 2)) AS rmse,
    max(deviation) AS max_deviation
FROM scored_rides
WHERE window_end <= (SELECT max(event_time) FROM clean_rides) - INTERVAL 1 MINUTE
GROUP BY window_start
