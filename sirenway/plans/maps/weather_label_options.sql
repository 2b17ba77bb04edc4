-- Each label among the incident-report pairs, and whether the menu lists it.
WITH pairs AS (
    SELECT i.incident_id, i.xdsegid, i.time_utc::DATE AS date, w.description,
           if(isnan(i.response_time_sec), NULL, i.response_time_sec) AS response
    FROM incidents i
    LEFT JOIN weather w
      ON w.station_id IN ('KBNA', 'KJWN') AND date_trunc('hour', w.timestamp_utc) = date_trunc('hour', i.time_utc)
)
SELECT description, count(DISTINCT incident_id) AS incidents, count(DISTINCT xdsegid) AS segments,
       count(DISTINCT date) AS dates,
       coalesce(description IN (
           'Clear Sky', 'Few clouds', 'Scattered clouds', 'Broken clouds', 'Overcast clouds', 'Light rain',
           'Moderate rain', 'Heavy rain', 'Mix snow/rain', 'Light snow', 'Snow', 'Heavy snow'
       ), false) AS in_menu
FROM pairs GROUP BY description
