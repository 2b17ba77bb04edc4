-- Speed, speed relative to the segment's mean, and congestion per road class and label.
WITH moving AS (
    SELECT xd_id, measurement_tstamp, speed, if(isnan(congestion), NULL, congestion) AS congestion
    FROM traffic
    WHERE speed > 0 AND NOT isnan(speed) AND xd_id IS NOT NULL AND measurement_tstamp IS NOT NULL
), compared AS (
    SELECT *, speed / avg(speed) OVER (PARTITION BY xd_id) AS relative_speed FROM moving
), labelled_hours AS (
    SELECT DISTINCT date_trunc('hour', timestamp_utc) AS hour_start, description
    FROM weather WHERE station_id IN ('KBNA', 'KJWN') AND description IS NOT NULL
)
SELECT frc, description, count(*) AS readings, avg(speed) AS avg_speed, avg(relative_speed) AS avg_relative_speed,
       avg(congestion) AS avg_congestion
FROM compared
JOIN roads ON xdsegid = xd_id
JOIN labelled_hours ON hour_start = date_trunc('hour', measurement_tstamp)
GROUP BY ALL
