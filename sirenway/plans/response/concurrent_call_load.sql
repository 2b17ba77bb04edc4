-- For each incident, the others of its county that were open at its time.
WITH calls AS (
    SELECT incident_id, county, time_utc, response_time_sec, epoch_us(time_utc) AS micros
    FROM incidents JOIN roads USING (xdsegid) WHERE time_utc IS NOT NULL AND county IS NOT NULL
)
SELECT c.incident_id, c.county, c.time_utc, count(o.incident_id) AS open_calls
FROM calls c
LEFT JOIN calls o
  ON o.county = c.county AND o.incident_id <> c.incident_id AND NOT isnan(o.response_time_sec)
 AND o.micros <= c.micros AND (c.micros - o.micros) / 1e6 < o.response_time_sec
GROUP BY ALL
