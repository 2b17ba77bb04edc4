-- Mean response by county, road class and label, with every subtotal.
WITH pairs AS (
    SELECT i.incident_id, i.xdsegid, i.time_utc::DATE AS date, w.description,
           if(isnan(i.response_time_sec), NULL, i.response_time_sec) AS response
    FROM incidents i
    LEFT JOIN weather w
      ON w.station_id IN ('KBNA', 'KJWN') AND date_trunc('hour', w.timestamp_utc) = date_trunc('hour', i.time_utc)
)
SELECT grouping(county, frc, description)::INT AS total_level, county, frc, description, count(*) AS pairs,
       count(DISTINCT incident_id) AS incidents, avg(response) AS avg_response_time_sec
FROM pairs LEFT JOIN roads USING (xdsegid)
GROUP BY CUBE (county, frc, description) HAVING count(*) > 0
