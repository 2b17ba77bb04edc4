-- Readings with a speed above zero.
SELECT xd_id AS xdsegid, measurement_tstamp, speed, if(isnan(congestion), NULL, congestion) AS congestion
FROM traffic WHERE speed > 0 AND NOT isnan(speed)
