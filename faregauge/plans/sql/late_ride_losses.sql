WITH batches AS (
    SELECT
        date_trunc('minute', received_at) AS batch,
        max(max(event_time)) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
    FROM clean_rides
    GROUP BY batch
)
SELECT
    window_start,
    count(*) AS n_rides,
    count(*) FILTER (lost) AS n_lost,
    avg(fare_amount) AS avg_fare_all,
    avg(fare_amount) FILTER (lost IS NOT true) AS avg_fare_kept
FROM (
    SELECT *, window_start + INTERVAL 5 MINUTE <= newest_before - INTERVAL 1 MINUTE AS lost
    FROM sliding_rides
    JOIN batches ON batch = date_trunc('minute', received_at)
)
GROUP BY window_start
HAVING n_lost > 0
