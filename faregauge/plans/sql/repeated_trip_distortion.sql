SELECT
    time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
    count(*) AS n_rides,
    count(*) FILTER (superseded) AS n_superseded,
    avg(fare_amount) AS avg_fare_all,
    avg(fare_amount) FILTER (superseded IS NOT true) AS avg_fare_current
FROM (
    SELECT *, trip_id <> '' AND row_number() OVER newest_first > 1 AS superseded
    FROM clean_rides
    WINDOW newest_first AS (PARTITION BY trip_id ORDER BY received_at DESC, record_id DESC)
)
WHERE event_time IS NOT NULL
GROUP BY window_start
HAVING n_superseded > 0
