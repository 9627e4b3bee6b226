SELECT
    count(*) AS n_rides,
    distance_coef,
    intercept,
    sqrt(avg((fare_amount - intercept - distance_coef * distance_km) ^ 2)) AS rmse,
    if(min(fare_amount) < max(fare_amount), 1 - rmse ^ 2 / var_pop(fare_amount), 'NaN'::DOUBLE) AS r2
FROM typed_history, fitted_fare_model
WHERE distance_km IS NOT NULL AND fare_amount IS NOT NULL
GROUP BY distance_coef, intercept
