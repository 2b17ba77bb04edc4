-- Incidents with another within 300 m, more than 120 and at most 3600 seconds before them.
WITH located AS (
    SELECT * FROM incidents
    WHERE if(isnan(latitude), NULL, latitude) BETWEEN -90 AND 90
      AND if(isnan(longitude), NULL, longitude) BETWEEN -180 AND 180 AND (latitude <> 0 OR longitude <> 0)
), timed AS (
    SELECT *, floor(epoch(time_utc))::BIGINT AS whole FROM located
), pairs AS (
    SELECT b.incident_id, a.incident_id AS primary_id, a.time_utc AS primary_time, b.whole - a.whole AS gap_sec,
           2 * 6371000 * asin(least(1, sqrt(
               pow(sin(radians(b.latitude - a.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
                   * pow(sin(radians(b.longitude - a.longitude) / 2), 2)
           ))) AS distance_m
    FROM timed a JOIN timed b ON a.whole < b.whole - 120 AND a.whole >= b.whole - 3600
)
SELECT incident_id, count(*) OVER (PARTITION BY incident_id) AS candidates, primary_id, gap_sec, distance_m
FROM pairs WHERE distance_m <= 300
QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY primary_time DESC, primary_id) = 1
