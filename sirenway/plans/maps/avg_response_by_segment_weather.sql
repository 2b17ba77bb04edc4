-- Mean response per segment and weather label, over incident-report pairs.
WITH pairs AS (
    SELECT i.incident_id, i.xdsegid, i.time_utc::DATE AS date, w.description,
           if(isnan(i.response_time_sec), NULL, i.response_time_sec) AS response
    FROM incidents i
    LEFT JOIN weather w
      ON w.station_id IN ('KBNA', 'KJWN') AND date_trunc('hour', w.timestamp_utc) = date_trunc('hour', i.time_utc)
)
SELECT xdsegid, description, count(DISTINCT incident_id) AS incidents, count(*) AS pairs,
       avg(response) AS avg_response_time_sec
FROM pairs GROUP BY ALL
