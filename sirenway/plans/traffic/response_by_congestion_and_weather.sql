-- Mean response per label and band of the worst congestion within 300 seconds.
WITH moving AS (
    SELECT xd_id, measurement_tstamp, speed, if(isnan(congestion), NULL, congestion) AS congestion
    FROM traffic
    WHERE speed > 0 AND NOT isnan(speed) AND xd_id IS NOT NULL AND measurement_tstamp IS NOT NULL
), matches AS (
    SELECT i.incident_id, i.xdsegid, t.measurement_tstamp,
           floor(epoch(t.measurement_tstamp))::BIGINT - floor(epoch(i.time_utc))::BIGINT AS dt, t.speed, t.congestion
    FROM incidents i JOIN moving t ON t.xd_id = i.xdsegid
), worst AS (
    SELECT incident_id, max(congestion) AS congestion FROM matches WHERE abs(dt) <= 300 GROUP BY ALL
), labelled AS (
    SELECT DISTINCT i.incident_id, i.xdsegid, i.time_utc, i.response_time_sec AS response, w.description
    FROM incidents i
    JOIN weather w
      ON w.station_id IN ('KBNA', 'KJWN') AND date_trunc('hour', w.timestamp_utc) = date_trunc('hour', i.time_utc)
    WHERE NOT isnan(i.response_time_sec) AND w.description IS NOT NULL
)
SELECT description,
       CASE WHEN congestion < 0.25 THEN 'free' WHEN congestion < 0.5 THEN 'slow'
            WHEN congestion >= 0.5 THEN 'jammed' ELSE 'unknown' END AS band,
       count(*) AS incidents, avg(response) AS avg_response_time_sec
FROM labelled LEFT JOIN worst USING (incident_id) GROUP BY ALL
