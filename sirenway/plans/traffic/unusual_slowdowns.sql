-- Readings below half their segment's median speed at that hour of day.
WITH moving AS (
    SELECT xd_id, measurement_tstamp, speed, if(isnan(congestion), NULL, congestion) AS congestion
    FROM traffic
    WHERE speed > 0 AND NOT isnan(speed) AND xd_id IS NOT NULL AND measurement_tstamp IS NOT NULL
), readings AS (
    SELECT xd_id, measurement_tstamp, hour(measurement_tstamp) AS hour, min(speed) AS speed FROM moving GROUP BY ALL
), usual AS (
    SELECT xd_id, hour, median(speed) AS usual_speed FROM readings GROUP BY ALL HAVING count(*) >= 10
)
SELECT xd_id, measurement_tstamp, speed, usual_speed,
       EXISTS (
           FROM incidents
           WHERE xdsegid = xd_id AND epoch_us(measurement_tstamp) - epoch_us(time_utc) BETWEEN 0 AND 1800000000
       ) AS after_incident
FROM readings JOIN usual USING (xd_id, hour)
WHERE speed < usual_speed / 2
