WITH splits AS (
    SELECT *, if(event_time::DATE >= max(event_time::DATE) OVER () - 6, 'test', 'train') AS split_name
    FROM typed_history
    WHERE distance_km IS NOT NULL AND fare_amount IS NOT NULL AND event_time IS NOT NULL
),
fit AS (
    SELECT
        if(min(distance_km) < max(distance_km), regr_slope(fare_amount, distance_km), 0) AS distance_coef,
        avg(fare_amount) AS mean_fare,
        mean_fare - distance_coef * avg(distance_km) AS intercept
    FROM splits
    WHERE split_name = 'train'
)
SELECT
    split_name, count(*) AS n_rides, distance_coef, intercept,
    sqrt(avg((fare_amount - intercept - distance_coef * distance_km) ^ 2)) AS rmse,
    avg(abs(fare_amount - intercept - distance_coef * distance_km)) AS mae,
    sqrt(avg((fare_amount - mean_fare) ^ 2)) AS baseline_rmse
FROM splits, fit
GROUP BY ALL
