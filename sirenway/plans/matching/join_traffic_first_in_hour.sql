-- Each incident with the first moving reading of its segment in its hour.
WITH moving AS (
    SELECT xd_id, measurement_tstamp, speed, if(isnan(congestion), NULL, congestion) AS congestion
    FROM traffic
    WHERE speed > 0 AND NOT isnan(speed) AND xd_id IS NOT NULL AND measurement_tstamp IS NOT NULL
)
SELECT i.incident_id, i.xdsegid, i.time_utc, t.measurement_tstamp, t.speed, t.congestion
FROM incidents i
LEFT JOIN moving t ON t.xd_id = i.xdsegid AND date_trunc('hour', t.measurement_tstamp) = date_trunc('hour', i.time_utc)
QUALIFY row_number() OVER (
    PARTITION BY i.incident_id ORDER BY t.measurement_tstamp, t.speed, t.congestion NULLS LAST
) = 1
