WITH usable AS (
    SELECT *, max(received_at::DATE) OVER () - received_at::DATE AS age_days
    FROM clean_rides
    WHERE distance_km IS NOT NULL AND fare_amount IS NOT NULL
),
entrants AS (
    SELECT 'champion' AS model_role, distance_coef, intercept FROM fare_model
    UNION ALL
    SELECT 'challenger', regr_slope(fare_amount, distance_km), regr_intercept(fare_amount, distance_km)
    FROM usable
    WHERE age_days BETWEEN 1 AND 7
)
SELECT *, 1 = row_number() OVER (ORDER BY test_rmse * if(model_role = 'champion', 0.99, 1), model_role DESC) AS chosen
FROM (
    SELECT
        entrants.*,
        count(*) AS n_test,
        sqrt(avg((fare_amount - intercept - distance_coef * distance_km) ^ 2)) AS test_rmse
    FROM entrants, usable
    WHERE age_days = 0
    GROUP BY ALL
)
