-- The county's ten slowest segments per label, among those with three incidents or more.
WITH labelled AS (
    SELECT DISTINCT i.incident_id, i.xdsegid, i.time_utc, i.response_time_sec AS response, w.description
    FROM incidents i
    JOIN weather w
      ON w.station_id IN ('KBNA', 'KJWN') AND date_trunc('hour', w.timestamp_utc) = date_trunc('hour', i.time_utc)
    WHERE NOT isnan(i.response_time_sec) AND w.description IS NOT NULL
)
SELECT description, row_number() OVER (PARTITION BY description ORDER BY avg(response) DESC, xdsegid)::INT AS place,
       xdsegid, road_name, count(*) AS incidents, avg(response) AS avg_response_time_sec
FROM labelled JOIN roads USING (xdsegid)
WHERE county = 'DAVIDSON'
GROUP BY description, xdsegid, road_name HAVING count(*) >= 3
QUALIFY place <= 10
