SELECT
    (CASE WHEN distance_km < 0 THEN -5 WHEN distance_km >= 50 THEN 50 ELSE floor(distance_km / 5) * 5 END)::INTEGER
        AS band_start_km,
    count(*) AS n_rides,
    avg(fare_amount) AS avg_fare,
    avg(predicted_fare) AS avg_predicted,
    avg(residual) AS bias,
    quantile_cont(deviation, 0.5) AS median_deviation,
    quantile_cont(deviation, 0.95) AS p95_deviation
FROM scored_rides
WHERE residual IS NOT NULL
GROUP BY band_start_km
