-- Runs of consecutive heavy readings, with the incidents from half an hour before each to its end.
WITH readings AS (
    SELECT xd_id, measurement_tstamp AS measured, max(congestion) AS congestion
    FROM traffic WHERE xd_id IS NOT NULL AND measurement_tstamp IS NOT NULL AND NOT isnan(congestion) GROUP BY ALL
), marked AS (
    SELECT *, (lag(congestion) OVER in_order >= 0.5
               AND epoch_us(measured) - lag(epoch_us(measured)) OVER in_order <= 600000000) IS NOT TRUE AS begins
    FROM readings WINDOW in_order AS (PARTITION BY xd_id ORDER BY measured)
), numbered AS (
    SELECT *, sum(begins::INT) OVER (PARTITION BY xd_id ORDER BY measured) AS episode
    FROM marked WHERE congestion >= 0.5
), episodes AS (
    SELECT xd_id, min(measured) AS start_time, max(measured) AS end_time, count(*) AS readings,
           max(congestion) AS peak_congestion
    FROM numbered GROUP BY xd_id, episode
)
SELECT e.*, count(incident_id) AS incidents
FROM episodes e
LEFT JOIN incidents
  ON xdsegid = xd_id AND epoch_us(time_utc) BETWEEN epoch_us(start_time) - 1800000000 AND epoch_us(end_time)
GROUP BY ALL
