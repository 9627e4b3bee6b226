SELECT
    *,
    if(abs(next_avg_fare - forecast_avg_fare) < 1e-6, 0, next_avg_fare - forecast_avg_fare) AS forecast_error,
    if(abs(next_avg_fare - avg_fare) < 1e-6, 0, next_avg_fare - avg_fare) AS naive_error
FROM (
    SELECT
        own.window_start,
        own.avg_fare,
        own.intercept + own.hour_coef * hour(window_end) + own.minute_coef * minute(window_end) AS forecast_avg_fare,
        later.avg_fare AS next_avg_fare
    FROM (SELECT *, window_start + INTERVAL 5 MINUTE AS window_end FROM scored_windows) AS own
    LEFT JOIN scored_windows AS later ON later.window_start = window_end
)
