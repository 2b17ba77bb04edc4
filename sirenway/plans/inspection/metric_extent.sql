-- The extreme averages of the daily layer.
WITH pairs AS (
    SELECT i.incident_id, i.xdsegid, i.time_utc::DATE AS date, w.description,
           if(isnan(i.response_time_sec), NULL, i.response_time_sec) AS response
    FROM incidents i
    LEFT JOIN weather w
      ON w.station_id IN ('KBNA', 'KJWN') AND date_trunc('hour', w.timestamp_utc) = date_trunc('hour', i.time_utc)
), daily AS (
    SELECT xdsegid, date, avg(response) AS avg_response_time_sec FROM pairs GROUP BY ALL
), vertices AS (
    SELECT xdsegid, county, frc, road_name, k::INT AS vertex_idx,
           geometry.coordinates[k + 1][1] AS lon, geometry.coordinates[k + 1][2] AS lat
    FROM roads, unnest(range(len(geometry.coordinates))) AS places(k)
    WHERE county = 'DAVIDSON' AND geometry.type = 'LineString'
)
SELECT min(avg_response_time_sec) AS min_value, max(avg_response_time_sec) AS max_value
FROM daily JOIN vertices USING (xdsegid)
