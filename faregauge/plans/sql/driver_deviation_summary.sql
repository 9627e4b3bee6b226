SELECT
    driver_id,
    count(*) AS n_rides,
    sum(fare_amount) AS total_fare,
    sum(predicted_fare) AS total_predicted,
    avg(residual) AS mean_residual,
    avg(deviation) AS mean_deviation,
    count(*) FILTER (residual > 20) AS n_over,
    count(*) FILTER (residual < -20) AS n_under
FROM scored_rides
WHERE driver_id IS NOT NULL AND residual IS NOT NULL
GROUP BY driver_id
