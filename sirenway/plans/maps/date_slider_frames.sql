-- For each calendar day, a summary of the map points within ten days of it.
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
), points AS (
    SELECT * FROM daily JOIN vertices USING (xdsegid) WHERE date IS NOT NULL
), calendar AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS day FROM points
)
SELECT day::VARCHAR AS label, epoch(day)::BIGINT AS epoch_sec, day - 10 AS window_start, day + 10 AS window_end,
       count(date) AS points, min(avg_response_time_sec) AS min_avg_sec, max(avg_response_time_sec) AS max_avg_sec,
       avg(lat) AS center_lat, avg(lon) AS center_lon
FROM calendar LEFT JOIN points ON date BETWEEN day - 10 AND day + 10
GROUP BY day
