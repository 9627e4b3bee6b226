WITH feature_values AS (
    UNPIVOT (
        SELECT true AS is_history, distance_km, fare_amount FROM typed_history
        UNION ALL
        SELECT false, distance_km, fare_amount FROM clean_rides
    ) ON distance_km, fare_amount INTO NAME feature VALUE amount
),
bins AS (
    SELECT feature, bin_no::INTEGER AS bin_no, if(bin_no < 10, min(amount), NULL) AS upper_cut
    FROM range(1, 11) AS numbers (bin_no), (
        SELECT
            *,
            count(*) OVER (PARTITION BY feature ORDER BY amount) AS n_up_to,
            count(*) OVER (PARTITION BY feature) AS n_all
        FROM feature_values
        WHERE is_history
    )
    WHERE 10 * n_up_to >= bin_no * n_all
    GROUP BY feature, numbers.bin_no
),
counted AS (
    SELECT
        bounded.feature, bin_no, upper_cut,
        count(*) FILTER (is_history) AS n_history,
        count(*) FILTER (NOT is_history) AS n_recent
    FROM (SELECT *, lag(upper_cut) OVER (PARTITION BY feature ORDER BY bin_no) AS lower_cut FROM bins) AS bounded
    LEFT JOIN feature_values ON feature_values.feature = bounded.feature
        AND amount > coalesce(lower_cut, '-inf'::DOUBLE) AND amount <= coalesce(upper_cut, 'inf'::DOUBLE)
    GROUP BY ALL
)
SELECT * EXCLUDE (p, q), (q - p) * ln(q / p) AS psi_term
FROM (
    SELECT
        *,
        (n_history + 1) / (sum(n_history) OVER (PARTITION BY feature) + 10) AS p,
        (n_recent + 1) / (sum(n_recent) OVER (PARTITION BY feature) + 10) AS q
    FROM counted
)
