-- Each incident with its segment's moving readings from 900 seconds before to 300 after.
WITH moving AS (
    SELECT xd_id, measurement_tstamp, speed, if(isnan(congestion), NULL, congestion) AS congestion
    FROM traffic
    WHERE speed > 0 AND NOT isnan(speed) AND xd_id IS NOT NULL AND measurement_tstamp IS NOT NULL
), matches AS (
    SELECT i.incident_id, i.xdsegid, t.measurement_tstamp,
           floor(epoch(t.measurement_tstamp))::BIGINT - floor(epoch(i.time_utc))::BIGINT AS dt, t.speed, t.congestion
    FROM incidents i JOIN moving t ON t.xd_id = i.xdsegid
)
SELECT * FROM matches WHERE dt BETWEEN -900 AND 300
