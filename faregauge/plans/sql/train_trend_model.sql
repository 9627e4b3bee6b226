SELECT
    count(*) AS n_windows,
    hour_coef,
    minute_coef,
    intercept,
    sqrt(avg((avg_fare - intercept - hour_coef * h - minute_coef * m) ^ 2)) AS rmse,
    1 - rmse ^ 2 / var_pop(avg_fare) AS r2
FROM history_windows, fitted_trend_model
GROUP BY hour_coef, minute_coef, intercept
