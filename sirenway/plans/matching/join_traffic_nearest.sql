-- Each incident with its segment's nearest moving reading within 300 seconds.
WITH moving AS (
    SELECT xd_id, measurement_tstamp, speed, if(isnan(congestion), NULL, congestion) AS congestion
    FROM traffic
    WHERE speed > 0 AND NOT isnan(speed) AND xd_id IS NOT NULL AND measurement_tstamp IS NOT NULL
), matches AS (
    SELECT i.incident_id, i.xdsegid, t.measurement_tstamp,
           floor(epoch(t.measurement_tstamp))::BIGINT - floor(epoch(i.time_utc))::BIGINT AS dt, t.speed, t.congestion
    FROM incidents i JOIN moving t ON t.xd_id = i.xdsegid
), nearest AS (
    SELECT * FROM matches WHERE abs(dt) <= 300
    QUALIFY row_number() OVER (
        PARTITION BY incident_id ORDER BY abs(dt), measurement_tstamp, speed, congestion NULLS LAST
    ) = 1
)
SELECT incident_id, i.xdsegid, i.time_utc, measurement_tstamp, dt, speed, congestion
FROM incidents i LEFT JOIN nearest USING (incident_id)
