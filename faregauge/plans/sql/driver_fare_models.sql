WITH usable AS (
    SELECT * FROM clean_rides WHERE driver_id IS NOT NULL AND distance_km IS NOT NULL AND fare_amount IS NOT NULL
),
fits AS (
    SELECT
        driver_id,
        count(*) AS n_rides,
        if(min(distance_km) < max(distance_km), regr_slope(fare_amount, distance_km), 0) AS distance_coef,
        avg(fare_amount) - distance_coef * avg(distance_km) AS intercept
    FROM usable
    GROUP BY driver_id
)
SELECT * REPLACE (if(rmse < 0.001, 0, rmse) AS rmse)
FROM (
    SELECT fits.*, sqrt(avg((fare_amount - intercept - distance_coef * distance_km) ^ 2)) AS rmse
    FROM fits
    JOIN usable USING (driver_id)
    GROUP BY ALL
)
