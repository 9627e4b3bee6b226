SELECT 1 AS run_no, true AS trained, distance_coef, intercept FROM fitted_fare_model
UNION ALL
SELECT 2, false, distance_coef, intercept FROM fitted_fare_model
UNION ALL
SELECT 3, true, regr_slope(fare_amount, distance_km), regr_intercept(fare_amount, distance_km) FROM clean_rides
