-- Incidents per hour of each label.
WITH labelled_hours AS (
    SELECT DISTINCT date_trunc('hour', timestamp_utc) AS hour_start, description
    FROM weather WHERE station_id IN ('KBNA', 'KJWN') AND timestamp_utc IS NOT NULL AND description IS NOT NULL
), rates AS (
    SELECT description, count(DISTINCT hour_start) AS weather_hours, count(incident_id) AS incidents,
           count(incident_id) / count(DISTINCT hour_start) AS incidents_per_hour
    FROM labelled_hours LEFT JOIN incidents ON date_trunc('hour', time_utc) = hour_start
    GROUP BY ALL
)
SELECT r.*, r.incidents_per_hour / nullif(c.incidents_per_hour, 0) AS ratio_to_clear
FROM rates r LEFT JOIN rates c ON c.description = 'Clear Sky'
