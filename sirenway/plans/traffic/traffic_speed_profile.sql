-- Each segment's speeds per local hour, on workdays and on weekends.
WITH moving AS (
    SELECT xd_id, measurement_tstamp, speed, if(isnan(congestion), NULL, congestion) AS congestion
    FROM traffic
    WHERE speed > 0 AND NOT isnan(speed) AND xd_id IS NOT NULL AND measurement_tstamp IS NOT NULL
)
SELECT xd_id, isodow(timezone('America/Chicago', measurement_tstamp)) >= 6 AS weekend,
       hour(timezone('America/Chicago', measurement_tstamp))::INT AS local_hour,
       count(*) AS readings, count(*) / sum(1 / speed) AS harmonic_speed, quantile_cont(speed, 0.15) AS p15_speed,
       quantile_cont(speed, 0.5) AS median_speed, quantile_cont(speed, 0.85) AS p85_speed
FROM moving GROUP BY ALL
