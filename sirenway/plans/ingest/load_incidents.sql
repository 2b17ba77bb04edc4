-- Every incident with its date, hour and status.
SELECT incident_id, xdsegid, time_utc, if(isnan(response_time_sec), NULL, response_time_sec) AS response_time_sec,
       time_utc::DATE AS date, hour(time_utc)::INT AS hour,
       CASE WHEN time_utc IS NULL THEN 'no_time' WHEN xdsegid IS NULL THEN 'no_segment' ELSE 'ok' END AS status
FROM incidents
