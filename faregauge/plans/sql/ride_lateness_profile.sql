WITH lags AS (
    SELECT max(epoch_us(event_time)) OVER received_earlier - epoch_us(event_time) AS lag_micros
    FROM clean_rides
    WHERE event_time IS NOT NULL
    WINDOW received_earlier AS (ORDER BY epoch_us(received_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT *, n_late / nullif(n_rides, 0) AS late_share
FROM (
    SELECT
        delay_minutes,
        (SELECT count(*) FROM lags) AS n_rides,
        (SELECT count(*) FROM lags WHERE lag_micros > delay_minutes * 60000000::BIGINT) AS n_late
    FROM unnest([0, 1, 5, 15, 60, 1440]) AS delays (delay_minutes)
)
