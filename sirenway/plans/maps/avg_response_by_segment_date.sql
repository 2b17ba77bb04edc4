-- Mean response per segment and date, over incident-report pairs and over incidents.
WITH pairs AS (
    SELECT i.incident_id, i.xdsegid, i.time_utc::DATE AS date, w.description,
           if(isnan(i.response_time_sec), NULL, i.response_time_sec) AS response
    FROM incidents i
    LEFT JOIN weather w
      ON w.station_id IN ('KBNA', 'KJWN') AND date_trunc('hour', w.timestamp_utc) = date_trunc('hour', i.time_utc)
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY incident_id) AS pair_no FROM pairs
)
SELECT xdsegid, date, count(DISTINCT incident_id) AS incidents, count(*) AS pairs,
       avg(response) AS avg_response_time_sec, avg(response) FILTER (pair_no = 1) AS unweighted_avg_sec
FROM numbered GROUP BY ALL
