SELECT
    time_bucket(INTERVAL 5 MINUTE, received_at) AS window_start,
    window_start + INTERVAL 5 MINUTE AS window_end,
    count(*) AS n_lines,
    count(*) FILTER (reason IS NULL) AS n_accepted,
    count(*) FILTER (reason = 'malformed') AS n_rejected_malformed,
    count(*) FILTER (reason = 'distance') AS n_rejected_distance,
    count(*) FILTER (reason = 'fare') AS n_rejected_fare,
    count(*) FILTER (reason = 'time') AS n_rejected_time,
    count(*) FILTER (reason = 'range') AS n_rejected_range
FROM screened_feed
WHERE window_end <= (SELECT max(received_at) FROM screened_feed) - INTERVAL 1 MINUTE
GROUP BY window_start
