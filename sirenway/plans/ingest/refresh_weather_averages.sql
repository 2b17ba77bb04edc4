-- Averages per segment and label over all rows, beside the pairs among rows received before 2017-01-15.
WITH pairs AS (
    SELECT i.incident_id, i.xdsegid, i.time_utc::DATE AS date, w.description,
           if(isnan(i.response_time_sec), NULL, i.response_time_sec) AS response
    FROM incidents i
    LEFT JOIN weather w
      ON w.station_id IN ('KBNA', 'KJWN') AND date_trunc('hour', w.timestamp_utc) = date_trunc('hour', i.time_utc)
), current_groups AS (
    SELECT xdsegid, description, count(*) AS pairs, avg(response) AS avg_response_time_sec FROM pairs GROUP BY ALL
), earlier_groups AS (
    SELECT i.xdsegid, w.description, count(*) AS pairs
    FROM (FROM incidents WHERE received_at < TIMESTAMPTZ '2017-01-15 00:00:00+00') i
    LEFT JOIN (FROM weather WHERE received_at < TIMESTAMPTZ '2017-01-15 00:00:00+00') w
      ON w.station_id IN ('KBNA', 'KJWN') AND date_trunc('hour', w.timestamp_utc) = date_trunc('hour', i.time_utc)
    GROUP BY ALL
)
SELECT c.xdsegid, c.description, c.pairs, coalesce(e.pairs, 0) AS pairs_before, c.avg_response_time_sec
FROM current_groups c
LEFT JOIN earlier_groups e
  ON e.xdsegid IS NOT DISTINCT FROM c.xdsegid AND e.description IS NOT DISTINCT FROM c.description
