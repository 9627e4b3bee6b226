WITH usable AS (
    SELECT received_at::DATE AS day, distance_km, fare_amount
    FROM clean_rides
    WHERE distance_km IS NOT NULL AND fare_amount IS NOT NULL
),
fits AS (
    SELECT
        delivery_date,
        count(*) AS n_total,
        if(min(distance_km) < max(distance_km), regr_slope(fare_amount, distance_km), 0) AS distance_coef,
        avg(fare_amount) - distance_coef * avg(distance_km) AS intercept
    FROM (SELECT DISTINCT day AS delivery_date FROM usable)
    JOIN usable ON day <= delivery_date
    GROUP BY delivery_date
)
SELECT
    delivery_date, count(*) AS n_new, n_total, distance_coef, intercept,
    sqrt(avg((fare_amount - previous.intercept - previous.distance_coef * distance_km) ^ 2)) AS rmse_before
FROM (SELECT *, lag(fits) OVER (ORDER BY delivery_date) AS previous FROM fits)
JOIN usable ON day = delivery_date
GROUP BY ALL
