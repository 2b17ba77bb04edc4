-- The mean position of the daily layer's points.
WITH vertices AS (
    SELECT xdsegid, county, frc, road_name, k::INT AS vertex_idx,
           geometry.coordinates[k + 1][1] AS lon, geometry.coordinates[k + 1][2] AS lat
    FROM roads, unnest(range(len(geometry.coordinates))) AS places(k)
    WHERE county = 'DAVIDSON' AND geometry.type = 'LineString'
)
SELECT avg(lat) AS center_lat, avg(lon) AS center_lon
FROM (SELECT DISTINCT xdsegid, time_utc::DATE FROM incidents) JOIN vertices USING (xdsegid)
