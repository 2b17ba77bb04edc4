-- Each incident with the first label of the nearest station that reported in its hour.
WITH located AS (
    SELECT * FROM incidents
    WHERE if(isnan(latitude), NULL, latitude) BETWEEN -90 AND 90
      AND if(isnan(longitude), NULL, longitude) BETWEEN -180 AND 180 AND (latitude <> 0 OR longitude <> 0)
), placed AS (
    SELECT * FROM stations
    WHERE if(isnan(latitude), NULL, latitude) BETWEEN -90 AND 90
      AND if(isnan(longitude), NULL, longitude) BETWEEN -180 AND 180 AND (latitude <> 0 OR longitude <> 0)
), nearest AS (
    SELECT i.incident_id, s.station_id, w.description,
           2 * 6371000 * asin(least(1, sqrt(
               pow(sin(radians(s.latitude - i.latitude) / 2), 2)
               + cos(radians(i.latitude)) * cos(radians(s.latitude))
                   * pow(sin(radians(s.longitude - i.longitude) / 2), 2)
           ))) AS distance_m
    FROM located i
    JOIN weather w ON w.description IS NOT NULL AND date_trunc('hour', w.timestamp_utc) = date_trunc('hour', i.time_utc)
    JOIN placed s ON s.station_id = w.station_id
    QUALIFY row_number() OVER (
        PARTITION BY i.incident_id ORDER BY distance_m, s.station_id, w.timestamp_utc, w.description
    ) = 1
)
SELECT incident_id, station_id, distance_m, description FROM incidents LEFT JOIN nearest USING (incident_id)
