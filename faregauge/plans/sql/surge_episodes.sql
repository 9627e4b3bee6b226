SELECT
    min(window_start) AS episode_start,
    max(window_start) + INTERVAL 5 MINUTE AS episode_end,
    count(*) AS n_windows,
    sum(n_rides)::BIGINT AS n_rides,
    max(avg_fare - prediction) AS peak_excess
FROM (
    SELECT *, window_start - to_minutes(5 * row_number() OVER (ORDER BY window_start)) AS episode
    FROM scored_windows
    WHERE avg_fare > 1.25 * prediction
)
GROUP BY episode
