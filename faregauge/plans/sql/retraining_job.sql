WITH usable AS (
    SELECT *
    FROM (
        SELECT trip_id, distance_km AS km, fare_amount AS fare, event_time, received_at FROM clean_rides
        UNION ALL
        SELECT trip_id, distance_km, fare_amount, event_time, received_at FROM decoded_feed
        UNION ALL
        SELECT trip_id, distance_km, fare_amount, event_time, NULL FROM typed_history
        UNION ALL
        SELECT trip_id, distances.number, fares.number, event_time, NULL
        FROM csv_records
        JOIN decimals AS distances ON distances.cell = distance_km
        JOIN decimals AS fares ON fares.cell = fare_amount
        JOIN iso_times ON time_text = ride_timestamp
    )
    WHERE km IS NOT NULL AND fare IS NOT NULL AND event_time IS NOT NULL
),
kept AS (
    SELECT * FROM usable
    QUALIFY coalesce(trip_id, '') = '' OR 1 = row_number() OVER (
        PARTITION BY trip_id ORDER BY received_at DESC NULLS LAST, event_time DESC, fare DESC, km DESC
    )
),
windows AS (SELECT hour(start) AS h, minute(start) AS m, fare FROM (
    SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS start, avg(fare) AS fare FROM kept GROUP BY ALL
)),
line AS (SELECT regr_slope(fare, km) AS distance_coef, regr_intercept(fare, km) AS fare_intercept FROM kept),
-- Stated for rides that fix both fits.
plane AS (
    SELECT
        var_pop(h) * var_pop(m) - covar_pop(h, m) ^ 2 AS determinant,
        (covar_pop(h, fare) * var_pop(m) - covar_pop(m, fare) * covar_pop(h, m)) / determinant AS hour_coef,
        (covar_pop(m, fare) * var_pop(h) - covar_pop(h, fare) * covar_pop(h, m)) / determinant AS minute_coef,
        avg(fare) - hour_coef * avg(h) - minute_coef * avg(m) AS trend_intercept
    FROM windows
)
SELECT
    (SELECT count(*) FROM usable) AS n_usable,
    (SELECT count(*) FROM kept) AS n_kept,
    (SELECT count(*) FROM windows) AS n_windows,
    distance_coef,
    fare_intercept,
    (SELECT sqrt(avg((fare - fare_intercept - distance_coef * km) ^ 2)) FROM kept) AS fare_rmse,
    hour_coef,
    minute_coef,
    trend_intercept,
    (SELECT sqrt(avg((fare - trend_intercept - hour_coef * h - minute_coef * m) ^ 2)) FROM windows) AS trend_rmse
FROM line, plane
