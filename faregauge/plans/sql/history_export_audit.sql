SELECT
    file_name,
    count(line_id) AS n_records,
    count(*) FILTER (NOT well_formed) AS n_ragged,
    count(distances.number) FILTER (fares.number IS NOT NULL) AS n_for_fare_model,
    count(event_time) FILTER (fares.number IS NOT NULL) AS n_for_trend_model
FROM (SELECT DISTINCT file_name FROM history_lines)
LEFT JOIN csv_records USING (file_name)
LEFT JOIN decimals AS distances ON distances.cell = distance_km
LEFT JOIN decimals AS fares ON fares.cell = fare_amount
LEFT JOIN iso_times ON time_text = ride_timestamp
GROUP BY file_name
