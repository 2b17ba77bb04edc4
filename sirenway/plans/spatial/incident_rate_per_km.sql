-- Each road's length and incidents per kilometre, beside the rate of its class.
WITH stretches AS (
    SELECT xdsegid, geometry.coordinates[k] AS p, geometry.coordinates[k + 1] AS q
    FROM roads, unnest(range(1, len(geometry.coordinates))) AS places(k)
    WHERE geometry.type = 'LineString'
), lengths AS (
    SELECT xdsegid, sum(2 * 6371000 * asin(least(1, sqrt(
        pow(sin(radians(q[2] - p[2]) / 2), 2)
        + cos(radians(p[2])) * cos(radians(q[2])) * pow(sin(radians(q[1] - p[1]) / 2), 2)
    )))) AS length_m
    FROM stretches GROUP BY xdsegid
), measured AS (
    SELECT xdsegid, frc, coalesce(length_m, 0) AS length_m, count(incident_id) AS incidents
    FROM roads LEFT JOIN lengths USING (xdsegid) LEFT JOIN incidents USING (xdsegid) GROUP BY ALL
)
SELECT *, incidents / nullif(length_m / 1000, 0) AS incidents_per_km,
       sum(incidents) FILTER (length_m > 0) OVER road_class
           / nullif(sum(length_m) OVER road_class / 1000, 0) AS class_per_km
FROM measured WINDOW road_class AS (PARTITION BY frc)
