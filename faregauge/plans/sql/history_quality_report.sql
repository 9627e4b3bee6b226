WITH cells (column_name, cell, readable, in_range) AS (
    SELECT 'trip_id', trip_id,
        regexp_full_match(trip_id, '[\s\v]*[[:xdigit:]]{8}(-[[:xdigit:]]{4}){3}-[[:xdigit:]]{12}[\s\v]*'), true
    FROM typed_history
    UNION ALL
    SELECT 'driver_id', raw.driver_id, driver_id IS NOT NULL, driver_id >= 1 FROM typed_history
    UNION ALL
    SELECT 'distance_km', raw.distance_km, distance_km IS NOT NULL, distance_km BETWEEN 1 AND 50 FROM typed_history
    UNION ALL
    SELECT 'fare_amount', raw.fare_amount, fare_amount IS NOT NULL, fare_amount BETWEEN 5 AND 150 FROM typed_history
    UNION ALL
    SELECT 'ride_timestamp', raw.ride_timestamp, event_time IS NOT NULL, true FROM typed_history
)
SELECT
    column_name,
    count(*) AS n_rows,
    count(*) FILTER (missing) AS n_missing,
    count(*) FILTER (NOT missing AND NOT readable) AS n_unreadable,
    count(*) FILTER (readable AND NOT in_range) AS n_out_of_range,
    count(*) FILTER (readable AND in_range) AS n_valid
FROM (SELECT *, regexp_full_match(coalesce(cell, ''), '[\s\v]*') AS missing FROM cells)
GROUP BY column_name
