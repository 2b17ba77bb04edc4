-- Mean congestion per segment and hour of day, as sized points on road vertices.
WITH hourly AS (
    SELECT hour(measurement_tstamp)::INT AS hour, xd_id AS xdsegid,
           avg(if(isnan(congestion), NULL, congestion)) AS avg_congestion
    FROM traffic WHERE measurement_tstamp IS NOT NULL GROUP BY ALL
), vertices AS (
    SELECT xdsegid, county, frc, road_name, k::INT AS vertex_idx,
           geometry.coordinates[k + 1][1] AS lon, geometry.coordinates[k + 1][2] AS lat
    FROM roads, unnest(range(len(geometry.coordinates))) AS places(k)
    WHERE county = 'DAVIDSON' AND geometry.type = 'LineString'
)
SELECT hour, xdsegid, vertex_idx, lon, lat, avg_congestion,
       coalesce(2 + 8 * (avg_congestion - min(avg_congestion) OVER shown)
                    / nullif(max(avg_congestion) OVER shown - min(avg_congestion) OVER shown, 0), 0) AS marker_size,
       avg(lat) OVER shown AS center_lat, avg(lon) OVER shown AS center_lon
FROM hourly JOIN vertices USING (xdsegid)
WINDOW shown AS (PARTITION BY hour)
