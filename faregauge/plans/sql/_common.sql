WITH
-- Each line, with its text as `ride` if that is a JSON object. DuckDB alone would also accept a trailing comma.
feed_objects AS (
    SELECT
        *,
        if(
            json_valid(line_text)
            AND regexp_matches(line_text, '^\s*\{')
            AND NOT regexp_matches(regexp_replace(line_text, '"([^"\\]|\\.)*"', '""', 'g'), ',\s*[]}]'),
            line_text,
            NULL
        ) AS ride
    FROM ride_feed
),
csv_records AS (
    SELECT
        line_id,
        file_name,
        [nullif(trim(cell, '"'), '') FOR cell IN regexp_extract_all(line_text || ',', '("[^"]*"|[^,]*),', 1)] AS cells,
        cells[1] AS trip_id,
        cells[2] AS driver_id,
        cells[3] AS distance_km,
        cells[4] AS fare_amount,
        cells[5] AS ride_timestamp,
        len(cells) = 5 AS well_formed
    FROM history_lines
    WHERE line_text <> 'trip_id,driver_id,distance_km,fare_amount,timestamp' AND trim(line_text, ' ') <> ''
),
-- Every text that is a readable time, with its UTC value.
iso_times AS (
    SELECT
        time_text,
        TRY_CAST(
            part.day || ' ' || coalesce(nullif(part.clock, ''), '00:00') || coalesce(nullif(part.seconds, ''), ':00')
            AS TIMESTAMP
        ) - to_minutes(
            if(part.sign = '-', -1, 1)
            * (60 * coalesce(TRY_CAST(part.hours AS INTEGER), 0) + coalesce(TRY_CAST(part.minutes AS INTEGER), 0))
        ) AS event_time
    FROM (
        SELECT
            time_text,
            regexp_extract(
                time_text,
                '^[\s\v]*(\d{4}-\d\d-\d\d)(?:[ T]((?:[01]\d|2[0-3]):\d\d)(:[0-5]\d(?:\.\d+)?)?'
                || '(?:Z|([+-])(\d\d)(?::?(\d\d))?)?)?[\s\v]*$',
                ['day', 'clock', 'seconds', 'sign', 'hours', 'minutes']
            ) AS part
        FROM (
            SELECT ride_timestamp AS time_text FROM ride_history
            UNION
            SELECT ride_timestamp FROM csv_records
            UNION
            SELECT ride ->> '$.timestamp' FROM feed_objects
        )
    )
    WHERE part.day <> ''
),
-- Every history cell that is a finite decimal number, with its value.
decimals AS (
    SELECT cell, TRY_CAST(cell AS DOUBLE) AS number
    FROM (
        SELECT unnest([distance_km, fare_amount]) AS cell FROM ride_history
        UNION
        SELECT unnest([distance_km, fare_amount]) FROM csv_records
    )
    WHERE regexp_full_match(cell, '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*') AND isfinite(number)
),
typed_history AS (
    SELECT
        trip_id,
        if(regexp_full_match(driver_id, '[\s\v]*[+-]?\d+[\s\v]*'), TRY_CAST(driver_id AS INTEGER), NULL) AS driver_id,
        distances.number AS distance_km,
        fares.number AS fare_amount,
        event_time,
        ride_history AS raw
    FROM ride_history
    LEFT JOIN decimals AS distances ON distances.cell = ride_history.distance_km
    LEFT JOIN decimals AS fares ON fares.cell = ride_history.fare_amount
    LEFT JOIN iso_times ON time_text = ride_timestamp
),
decoded_feed AS (
    SELECT * EXCLUDE (distance, fare, time_text)
    FROM (
        SELECT
            line_id,
            make_timestamp(epoch_us(received_at)) AS received_at,
            line_text,
            ride IS NULL AS malformed,
            ride ->> '$.trip_id' AS trip_id,
            if(json_type(ride, '$.driver_id') LIKE '%BIGINT', TRY_CAST(ride ->> '$.driver_id' AS INTEGER), NULL)
                AS driver_id,
            TRY_CAST(ride ->> '$.distance_km' AS DOUBLE) AS distance,
            TRY_CAST(ride ->> '$.fare_amount' AS DOUBLE) AS fare,
            if(json_type(ride, '$.distance_km') <> 'VARCHAR' AND isfinite(distance), distance, NULL) AS distance_km,
            if(json_type(ride, '$.fare_amount') <> 'VARCHAR' AND isfinite(fare), fare, NULL) AS fare_amount,
            ride ->> '$.timestamp' AS ride_timestamp
        FROM feed_objects
    )
    LEFT JOIN iso_times ON time_text = ride_timestamp
),
screened_feed AS (
    SELECT
        *,
        CASE
            WHEN malformed THEN 'malformed'
            WHEN distance_km IS NULL THEN 'distance'
            WHEN fare_amount IS NULL THEN 'fare'
            WHEN event_time IS NULL THEN 'time'
            WHEN distance_km NOT BETWEEN 1 AND 50 OR fare_amount NOT BETWEEN 5 AND 150 THEN 'range'
        END AS reason
    FROM decoded_feed
),
clean_rides AS (
    SELECT * REPLACE (
        if(isfinite(distance_km), distance_km, NULL) AS distance_km,
        if(isfinite(fare_amount), fare_amount, NULL) AS fare_amount,
        make_timestamp(epoch_us(event_time)) AS event_time,
        make_timestamp(epoch_us(received_at)) AS received_at
    )
    FROM rides
),
fare_model AS (SELECT intercept, distance_coef FROM fare_models ORDER BY model_id DESC LIMIT 1),
trend_model AS (SELECT intercept, hour_coef, minute_coef FROM trend_models ORDER BY model_id DESC LIMIT 1),
scored_rides AS (
    SELECT
        clean_rides.*,
        time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
        intercept + distance_coef * distance_km AS predicted_fare,
        fare_amount - predicted_fare AS residual,
        abs(residual) AS deviation
    FROM clean_rides, fare_model
),
-- Each ride once for each of its five sliding windows.
sliding_rides AS (
    SELECT *, date_trunc('minute', event_time) - to_minutes(unnest(range(5))) AS window_start
    FROM clean_rides
    WHERE event_time IS NOT NULL
),
sliding_feed AS (
    SELECT *, date_trunc('minute', event_time) - to_minutes(unnest(range(5))) AS window_start
    FROM decoded_feed
    WHERE event_time IS NOT NULL
),
scored_windows AS (
    SELECT *, intercept + hour_coef * hour(window_start) + minute_coef * minute(window_start) AS prediction
    FROM trend_model, (
        SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start, count(*) AS n_rides,
            avg(fare_amount) AS avg_fare
        FROM clean_rides
        WHERE event_time IS NOT NULL AND fare_amount IS NOT NULL
        GROUP BY ALL
    )
),
history_windows AS (
    SELECT *, hour(window_start) AS h, minute(window_start) AS m
    FROM (
        SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start, avg(fare_amount) AS avg_fare
        FROM typed_history
        WHERE event_time IS NOT NULL AND fare_amount IS NOT NULL
        GROUP BY ALL
    )
),
fitted_fare_model AS (
    SELECT
        if(min(distance_km) < max(distance_km), regr_slope(fare_amount, distance_km), 0) AS distance_coef,
        avg(fare_amount) - distance_coef * avg(distance_km) AS intercept
    FROM typed_history
    WHERE distance_km IS NOT NULL AND fare_amount IS NOT NULL
),
-- Stated for histories in which the fit is unique.
fitted_trend_model AS (
    SELECT
        var_pop(h) * var_pop(m) - covar_pop(h, m) ^ 2 AS determinant,
        (covar_pop(h, avg_fare) * var_pop(m) - covar_pop(m, avg_fare) * covar_pop(h, m)) / determinant AS hour_coef,
        (covar_pop(m, avg_fare) * var_pop(h) - covar_pop(h, avg_fare) * covar_pop(h, m)) / determinant AS minute_coef,
        avg(avg_fare) - hour_coef * avg(h) - minute_coef * avg(m) AS intercept
    FROM history_windows
)
