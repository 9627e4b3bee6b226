SELECT
    event_time::DATE AS ride_date,
    count(*) AS n_rides,
    count(residual) AS n_scored,
    avg(residual) AS bias,
    avg(deviation) AS mae,
    sqrt(avg(residual ^ 2)) AS rmse,
    if(count(DISTINCT scored_fare) > 1, 1 - rmse ^ 2 / var_pop(scored_fare), NULL) AS r2
FROM (SELECT *, if(residual IS NULL, NULL, fare_amount) AS scored_fare FROM scored_rides)
WHERE event_time IS NOT NULL
GROUP BY ride_date
