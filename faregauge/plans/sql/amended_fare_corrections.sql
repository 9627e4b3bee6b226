WITH stored AS (
    SELECT * FROM scored_rides
    QUALIFY 1 = row_number() OVER (PARTITION BY trip_id ORDER BY received_at DESC, record_id DESC)
),
sent_again AS (
    SELECT *, abs(fare_amount - (intercept + distance_coef * distance_km)) AS deviation
    FROM decoded_feed, fare_model
    WHERE fare_amount IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY trip_id ORDER BY received_at DESC, line_id DESC)
)
SELECT
    trip_id,
    stored.received_at AS old_received_at,
    stored.fare_amount AS old_fare_amount,
    stored.deviation AS old_deviation,
    sent_again.received_at AS new_received_at,
    sent_again.fare_amount AS new_fare_amount,
    sent_again.deviation AS new_deviation,
    CASE
        WHEN new_deviation > 20 AND (old_deviation > 20) IS NOT true THEN 'raised'
        WHEN old_deviation > 20 AND new_deviation <= 20 THEN 'withdrawn'
    END AS alert_change
FROM stored JOIN sent_again USING (trip_id)
WHERE trip_id <> '' AND new_received_at >= old_received_at AND new_fare_amount IS DISTINCT FROM old_fare_amount
