-- Each incident's segment speeds in the half hours before and after it.
WITH moving AS (
    SELECT xd_id, measurement_tstamp, speed, if(isnan(congestion), NULL, congestion) AS congestion
    FROM traffic
    WHERE speed > 0 AND NOT isnan(speed) AND xd_id IS NOT NULL AND measurement_tstamp IS NOT NULL
), matches AS (
    SELECT i.incident_id, i.xdsegid, t.measurement_tstamp,
           floor(epoch(t.measurement_tstamp))::BIGINT - floor(epoch(i.time_utc))::BIGINT AS dt, t.speed, t.congestion
    FROM incidents i JOIN moving t ON t.xd_id = i.xdsegid
)
SELECT incident_id, count(*) FILTER (dt < 0) AS readings_before, count(*) FILTER (dt >= 0) AS readings_after,
       avg(speed) FILTER (dt < 0) AS speed_before, avg(speed) FILTER (dt >= 0) AS speed_after,
       speed_after / speed_before AS speed_ratio, first(dt ORDER BY speed, dt) FILTER (dt >= 0) AS slowest_dt
FROM incidents LEFT JOIN (FROM matches WHERE abs(dt) <= 1800) USING (incident_id)
GROUP BY incident_id
