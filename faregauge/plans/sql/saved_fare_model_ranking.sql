WITH scores AS (
    SELECT
        model_id,
        fare_amount - (intercept + distance_coef * distance_km) AS residual,
        row_number() OVER (PARTITION BY record_id ORDER BY abs(residual), model_id DESC) AS place
    FROM clean_rides, fare_models
    WHERE residual IS NOT NULL
)
SELECT *, (row_number() OVER (ORDER BY rmse, model_id DESC))::INTEGER AS rank_no
FROM (
    SELECT
        model_id,
        count(residual) AS n_rides,
        avg(residual) AS bias,
        avg(abs(residual)) AS mae,
        sqrt(avg(residual ^ 2 ORDER BY residual)) AS rmse,
        count(*) FILTER (place = 1) AS n_closest
    FROM fare_models
    LEFT JOIN scores USING (model_id)
    GROUP BY model_id
)
