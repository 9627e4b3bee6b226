WITH levels AS (
    SELECT
        is_recent,
        date_trunc('hour', event_time) AS hour_start,
        24 * isodow(hour_start) + hour(hour_start) AS hour_of_week,
        count(*) AS n_rides,
        median(fare_amount / (intercept + distance_coef * distance_km)) AS level
    FROM fare_model, (
        SELECT false AS is_recent, event_time, distance_km, fare_amount FROM typed_history
        UNION ALL
        SELECT true, event_time, distance_km, fare_amount FROM clean_rides
    )
    WHERE event_time IS NOT NULL AND fare_amount IS NOT NULL AND intercept + distance_coef * distance_km > 0
    GROUP BY is_recent, hour_start
),
hours AS (
    SELECT hour_start, n_rides, level / usual AS price_index
    FROM levels
    JOIN (SELECT hour_of_week, median(level) AS usual FROM levels WHERE NOT is_recent GROUP BY ALL) USING (hour_of_week)
    WHERE is_recent AND usual > 0
),
sides AS (
    SELECT
        hours.*,
        other.price_index AS other_index,
        other.hour_start < hours.hour_start AS is_before,
        median(other.price_index) OVER (PARTITION BY hours.hour_start, is_before) AS middle
    FROM hours, hours AS other
),
splits AS (
    SELECT
        hour_start,
        n_rides,
        price_index,
        max(middle) FILTER (is_before) AS index_before,
        max(middle) FILTER (NOT is_before) AS index_after,
        sum(abs(other_index - middle)) AS split_cost
    FROM sides
    GROUP BY ALL
)
SELECT
    *,
    hour_start = (SELECT min(hour_start) FROM splits WHERE split_cost <= 1e-9 + (SELECT min(split_cost) FROM splits))
        AS chosen
FROM splits
