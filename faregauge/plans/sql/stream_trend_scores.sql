WITH deliveries AS (
    SELECT
        received_at::DATE AS delivery,
        max(max(event_time)) OVER (ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
    FROM decoded_feed
    GROUP BY delivery
)
SELECT
    window_start,
    window_start + INTERVAL 5 MINUTE AS window_end,
    avg(fare_amount) AS avg_fare,
    intercept + hour_coef * hour(window_start) + minute_coef * minute(window_start) AS predicted_next_avg_fare
FROM sliding_feed JOIN deliveries ON delivery = received_at::DATE, trend_model
WHERE window_end <= (SELECT max(event_time) FROM decoded_feed) - INTERVAL 1 MINUTE
    AND (newest_before IS NULL OR window_end > newest_before - INTERVAL 1 MINUTE)
GROUP BY ALL
