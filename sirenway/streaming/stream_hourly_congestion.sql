-- Rows, mean congestion and mean moving speed per segment and hour.
SELECT xd_id, date_trunc('hour', measurement_tstamp) AS hour_start, count(*) AS readings,
       avg(if(isnan(congestion), NULL, congestion)) AS avg_congestion,
       avg(speed) FILTER (speed > 0 AND NOT isnan(speed)) AS avg_moving_speed
FROM traffic WHERE xd_id IS NOT NULL AND measurement_tstamp IS NOT NULL GROUP BY ALL
