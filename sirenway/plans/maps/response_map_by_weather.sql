-- Segment averages under a clear sky, as sized points on road vertices.
WITH pairs AS (
    SELECT i.incident_id, i.xdsegid, i.time_utc::DATE AS date, w.description,
           if(isnan(i.response_time_sec), NULL, i.response_time_sec) AS response
    FROM incidents i
    LEFT JOIN weather w
      ON w.station_id IN ('KBNA', 'KJWN') AND date_trunc('hour', w.timestamp_utc) = date_trunc('hour', i.time_utc)
), by_label AS (
    SELECT xdsegid, description, avg(response) AS avg_response_time_sec FROM pairs GROUP BY ALL
), vertices AS (
    SELECT xdsegid, county, frc, road_name, k::INT AS vertex_idx,
           geometry.coordinates[k + 1][1] AS lon, geometry.coordinates[k + 1][2] AS lat
    FROM roads, unnest(range(len(geometry.coordinates))) AS places(k)
    WHERE county = 'DAVIDSON' AND geometry.type = 'LineString'
)
SELECT xdsegid, vertex_idx, lon, lat, description, avg_response_time_sec,
       coalesce(2 + 8 * (avg_response_time_sec - min(avg_response_time_sec) OVER shown)
                    / nullif(max(avg_response_time_sec) OVER shown - min(avg_response_time_sec) OVER shown, 0), 0)
           AS marker_size,
       avg(lat) OVER shown AS center_lat, avg(lon) OVER shown AS center_lon
FROM by_label JOIN vertices USING (xdsegid)
WHERE description = 'Clear Sky'
WINDOW shown AS ()
