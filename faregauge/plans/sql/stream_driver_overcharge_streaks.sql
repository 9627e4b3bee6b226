WITH runs AS (
    SELECT
        *,
        fare_amount > 1.25 * predicted_fare AS is_high,
        count(*) FILTER (NOT is_high) OVER (PARTITION BY driver_id ORDER BY received_at, record_id) AS streak_no
    FROM scored_rides
    WHERE driver_id IS NOT NULL AND residual IS NOT NULL
)
SELECT
    record_id, driver_id, received_at,
    first_value(record_id) OVER streak AS first_record_id,
    sum(residual) OVER streak AS excess_fare
FROM runs
WHERE is_high
WINDOW streak AS (PARTITION BY driver_id, streak_no ORDER BY received_at, record_id)
QUALIFY row_number() OVER streak = 3
