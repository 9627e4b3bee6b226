WITH scores AS (
    SELECT
        model_id,
        avg_fare - (intercept + hour_coef * hour(window_start) + minute_coef * minute(window_start)) AS residual,
        row_number() OVER (PARTITION BY window_start ORDER BY abs(residual), model_id DESC) AS place
    FROM (SELECT window_start, avg_fare FROM scored_windows), trend_models
)
SELECT *, (row_number() OVER (ORDER BY rmse, model_id DESC))::INTEGER AS rank_no
FROM (
    SELECT
        model_id,
        count(residual) AS n_windows,
        avg(residual) AS bias,
        avg(abs(residual)) AS mae,
        sqrt(avg(residual ^ 2 ORDER BY residual)) AS rmse,
        count(*) FILTER (place = 1) AS n_closest
    FROM trend_models
    LEFT JOIN scores USING (model_id)
    GROUP BY model_id
)
