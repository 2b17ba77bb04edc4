-- Each incident with every report of the chosen stations in its hour.
SELECT i.incident_id, i.xdsegid, if(isnan(i.response_time_sec), NULL, i.response_time_sec) AS response_time_sec,
       i.time_utc::DATE AS date, hour(i.time_utc)::INT AS hour, w.station_id, w.timestamp_utc, w.description
FROM incidents i
LEFT JOIN weather w
  ON w.station_id IN ('KBNA', 'KJWN') AND date_trunc('hour', w.timestamp_utc) = date_trunc('hour', i.time_utc)
