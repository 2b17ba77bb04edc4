-- Runs of wet hours, with the incidents during each and in the six hours after.
WITH wet_hours AS (
    SELECT date_trunc('hour', timestamp_utc) AS hour_start, max(precip_mm) AS precip_mm,
           epoch(hour_start) / 3600 - row_number() OVER (ORDER BY hour_start) AS storm
    FROM weather
    WHERE station_id IN ('KBNA', 'KJWN') AND timestamp_utc IS NOT NULL AND precip_mm > 0 AND NOT isnan(precip_mm)
    GROUP BY hour_start
), storms AS (
    SELECT min(hour_start) AS start_time, max(hour_start) + INTERVAL 1 HOUR AS end_time,
           max(precip_mm) AS peak_precip_mm
    FROM wet_hours GROUP BY storm
)
SELECT start_time, end_time, peak_precip_mm,
       count(*) FILTER (time_utc < end_time) AS incidents,
       avg(if(isnan(response_time_sec), NULL, response_time_sec)) FILTER (time_utc < end_time) AS avg_response_time_sec,
       count(*) FILTER (time_utc >= end_time) AS incidents_after,
       avg(if(isnan(response_time_sec), NULL, response_time_sec)) FILTER (time_utc >= end_time) AS avg_after_sec
FROM storms LEFT JOIN incidents ON time_utc >= start_time AND time_utc < end_time + INTERVAL 6 HOUR
GROUP BY start_time, end_time, peak_precip_mm
