WITH distances AS (SELECT count(distance_km) AS n_scored, avg(distance_km) AS km FROM clean_rides),
windows AS (
    SELECT count(*) AS n_scored, avg(hour(window_start)) AS h, avg(minute(window_start)) AS m
    FROM (SELECT DISTINCT window_start FROM sliding_rides)
)
SELECT
    'fare' AS model_name, intercept, distance_coef AS first_coef, NULL::DOUBLE AS second_coef, n_scored,
    intercept + distance_coef * km AS mean_prediction
FROM fitted_fare_model, distances
UNION ALL
SELECT 'trend', intercept, hour_coef, minute_coef, n_scored, intercept + hour_coef * h + minute_coef * m
FROM fitted_trend_model, windows
