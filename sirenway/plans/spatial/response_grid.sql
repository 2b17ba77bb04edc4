-- Incidents per grid cell at three zoom levels.
WITH located AS (
    SELECT * FROM incidents
    WHERE if(isnan(latitude), NULL, latitude) BETWEEN -90 AND 90
      AND if(isnan(longitude), NULL, longitude) BETWEEN -180 AND 180 AND (latitude <> 0 OR longitude <> 0)
)
SELECT cells_per_degree, floor(longitude * cells_per_degree)::INT AS cell_x,
       floor(latitude * cells_per_degree)::INT AS cell_y, count(*) AS incidents,
       avg(if(isnan(response_time_sec), NULL, response_time_sec)) AS avg_response_time_sec,
       avg(latitude) AS center_lat, avg(longitude) AS center_lon
FROM (SELECT *, unnest([64, 256, 1024]) AS cells_per_degree FROM located)
GROUP BY ALL
