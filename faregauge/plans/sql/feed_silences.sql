WITH gaps AS (
    SELECT lag(received_at) OVER (ORDER BY received_at) AS silent_from, received_at AS silent_until
    FROM decoded_feed
    QUALIFY silent_until > silent_from + INTERVAL 5 MINUTE
)
SELECT gaps.*, (epoch_us(silent_until) - epoch_us(silent_from)) / 1e6 AS silent_seconds, count(*) AS n_lines_after
FROM gaps
JOIN decoded_feed ON received_at >= silent_until AND received_at < silent_until + INTERVAL 1 MINUTE
GROUP BY ALL
