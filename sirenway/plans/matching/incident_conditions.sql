-- Each incident with its road and the last weather report and moving reading before it.
WITH moving AS (
    SELECT xd_id, measurement_tstamp, speed, if(isnan(congestion), NULL, congestion) AS congestion
    FROM traffic
    WHERE speed > 0 AND NOT isnan(speed) AND xd_id IS NOT NULL AND measurement_tstamp IS NOT NULL
), last_report AS (
    SELECT i.incident_id, w.timestamp_utc AS weather_time, w.description
    FROM incidents i
    JOIN weather w ON epoch_us(w.timestamp_utc) BETWEEN epoch_us(i.time_utc) - 7200000000 AND epoch_us(i.time_utc)
    WHERE w.station_id IN ('KBNA', 'KJWN') AND w.description IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY i.incident_id ORDER BY w.timestamp_utc DESC, w.station_id, w.description
    ) = 1
), last_reading AS (
    SELECT i.incident_id, t.measurement_tstamp AS reading_time, t.speed, t.congestion
    FROM incidents i JOIN moving t ON t.xd_id = i.xdsegid
    WHERE epoch_us(i.time_utc) - epoch_us(t.measurement_tstamp) BETWEEN 0 AND 900000000
    QUALIFY row_number() OVER (
        PARTITION BY i.incident_id ORDER BY reading_time DESC, t.speed, t.congestion NULLS LAST
    ) = 1
)
SELECT incident_id, i.time_utc::DATE AS date,
       if(isnan(i.response_time_sec), NULL, i.response_time_sec) AS response_time_sec,
       county, frc, weather_time, description, reading_time, speed, congestion
FROM incidents i
LEFT JOIN roads USING (xdsegid)
LEFT JOIN last_report USING (incident_id)
LEFT JOIN last_reading USING (incident_id)
