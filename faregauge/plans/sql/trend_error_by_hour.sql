SELECT
    isodow(window_start)::INTEGER AS day_of_week,
    hour(window_start)::INTEGER AS hour_of_day,
    count(*) AS n_windows,
    avg(avg_fare) AS mean_avg_fare,
    avg(prediction) AS mean_prediction,
    avg(avg_fare - prediction) AS bias,
    sqrt(avg((avg_fare - prediction) ^ 2)) AS rmse
FROM scored_windows
GROUP BY ALL
