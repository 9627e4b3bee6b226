WITH smoothed AS (
    SELECT
        own.window_start,
        own.avg_fare,
        weighted_avg(earlier.avg_fare, 0.5 ^ (date_diff('minute', earlier.window_start, own.window_start) / 15))
            AS smoothed_fare
    FROM scored_windows AS own
    JOIN scored_windows AS earlier
        ON earlier.window_start BETWEEN own.window_start - INTERVAL 55 MINUTE AND own.window_start
    GROUP BY own.window_start, own.avg_fare
)
SELECT today.*, yesterday.smoothed_fare AS smoothed_day_before
FROM smoothed AS today
LEFT JOIN smoothed AS yesterday ON yesterday.window_start = today.window_start - INTERVAL 24 HOUR
