SELECT
    record_id, window_start, predicted_fare, n_peers, price_level,
    if(abs(fare_amount - price_level * predicted_fare) < 1e-6, 0, abs(fare_amount - price_level * predicted_fare))
        AS adjusted_deviation
FROM (
    SELECT
        *,
        count(*) OVER peers AS n_peers,
        if(sum(predicted_fare) OVER peers > 0, sum(fare_amount) OVER peers / sum(predicted_fare) OVER peers, 1)
            AS price_level
    FROM scored_rides
    WHERE event_time IS NOT NULL AND residual IS NOT NULL
    WINDOW peers AS (
        PARTITION BY window_start ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    )
)
