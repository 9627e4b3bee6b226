SELECT
    window_start, window_start + INTERVAL 5 MINUTE AS window_end, n_rides AS n_fares, avg_fare,
    prediction AS expected_fare
FROM scored_windows
WHERE window_end <= (SELECT max(event_time) FROM clean_rides) - INTERVAL 1 MINUTE
    AND avg_fare > 1.25 * prediction
