-- Daily segment averages with lost incidents snapped to a road and those within 120 seconds of another left out.
WITH located AS (
    SELECT * FROM incidents
    WHERE if(isnan(latitude), NULL, latitude) BETWEEN -90 AND 90
      AND if(isnan(longitude), NULL, longitude) BETWEEN -180 AND 180 AND (latitude <> 0 OR longitude <> 0)
), stretches AS (
    SELECT xdsegid, geometry.coordinates[k][1] AS x0, geometry.coordinates[k][2] AS y0,
           geometry.coordinates[k + 1][1] AS x1, geometry.coordinates[k + 1][2] AS y1
    FROM roads, unnest(range(1, len(geometry.coordinates))) AS places(k)
    WHERE geometry.type = 'LineString'
), measured AS (
    SELECT incident_id, s.xdsegid, 111195 * cos(radians(latitude)) AS east,
           (x0 - longitude) * east AS x, (y0 - latitude) * 111195 AS y,
           (x1 - x0) * east AS dx, (y1 - y0) * 111195 AS dy,
           least(1, greatest(0, coalesce(-(x * dx + y * dy) / nullif(dx * dx + dy * dy, 0), 0))) AS along,
           sqrt(pow(x + along * dx, 2) + pow(y + along * dy, 2)) AS metres
    FROM located JOIN stretches s ON latitude BETWEEN least(y0, y1) - 0.001 AND greatest(y0, y1) + 0.001
), nearest AS (
    SELECT incident_id, min(xdsegid) AS nearest_xdsegid
    FROM (FROM measured WHERE metres <= 100 QUALIFY metres <= min(metres) OVER (PARTITION BY incident_id) + 0.001)
    GROUP BY incident_id
), placed AS (
    SELECT incident_id, time_utc, response_time_sec, coalesce(r.xdsegid, nearest_xdsegid) AS road,
           r.xdsegid IS NULL AS recovered
    FROM incidents i LEFT JOIN roads r ON r.xdsegid = i.xdsegid LEFT JOIN nearest USING (incident_id)
), marked AS (
    SELECT *, coalesce(epoch_us(time_utc) - lag(epoch_us(time_utc)) OVER (
        PARTITION BY road ORDER BY time_utc, incident_id
    ) <= 120000000, false) AS is_repeat
    FROM placed WHERE road IS NOT NULL AND time_utc IS NOT NULL
)
SELECT road AS xdsegid, time_utc::DATE AS date, count(*) FILTER (NOT is_repeat) AS calls,
       count(*) FILTER (NOT is_repeat AND recovered) AS recovered_calls, count(*) FILTER (is_repeat) AS repeats,
       avg(response_time_sec) FILTER (NOT is_repeat AND NOT isnan(response_time_sec)) AS avg_response_time_sec
FROM marked GROUP BY ALL
