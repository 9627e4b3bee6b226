WITH centred AS (
    SELECT record_id, driver_id, residual, median(residual) OVER (PARTITION BY driver_id) AS driver_median
    FROM scored_rides
    WHERE driver_id IS NOT NULL AND residual IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY driver_id) >= 10
)
SELECT *, 0.6745 * (residual - driver_median) / driver_mad AS robust_score
FROM (SELECT *, median(abs(residual - driver_median)) OVER (PARTITION BY driver_id) AS driver_mad FROM centred)
WHERE driver_mad > 0 AND abs(robust_score) > 3.5
