SELECT
    * EXCLUDE (raw),
    event_time::DATE AS ride_date,
    CASE
        WHEN distance_km IS NULL THEN 'distance'
        WHEN fare_amount IS NULL THEN 'fare'
        WHEN event_time IS NULL THEN 'time'
    END AS reject_reason
FROM typed_history
