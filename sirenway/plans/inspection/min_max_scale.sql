-- Every daily segment average, scaled to a marker size from 2 to 10.
WITH pairs AS (
    SELECT i.incident_id, i.xdsegid, i.time_utc::DATE AS date, w.description,
           if(isnan(i.response_time_sec), NULL, i.response_time_sec) AS response
    FROM incidents i
    LEFT JOIN weather w
      ON w.station_id IN ('KBNA', 'KJWN') AND date_trunc('hour', w.timestamp_utc) = date_trunc('hour', i.time_utc)
), daily AS (
    SELECT xdsegid, date, avg(response) AS avg_response_time_sec FROM pairs GROUP BY ALL
)
SELECT *,
       coalesce(2 + 8 * (avg_response_time_sec - min(avg_response_time_sec) OVER shown)
                    / nullif(max(avg_response_time_sec) OVER shown - min(avg_response_time_sec) OVER shown, 0), 0)
           AS marker_size
FROM daily WINDOW shown AS ()
