-- Hours and incidents per combination of the two stations' first labels.
WITH first_labels AS (
    SELECT station_id, date_trunc('hour', timestamp_utc) AS hour_start,
           first(description ORDER BY timestamp_utc, description) AS description
    FROM weather WHERE timestamp_utc IS NOT NULL AND description IS NOT NULL GROUP BY ALL
), calls AS (
    SELECT date_trunc('hour', time_utc) AS hour_start, count(*) AS calls
    FROM incidents WHERE time_utc IS NOT NULL GROUP BY ALL
)
SELECT kbna.description AS kbna_label, kjwn.description AS kjwn_label, count(*) AS hour_count,
       coalesce(sum(calls), 0)::BIGINT AS incidents
FROM (FROM first_labels WHERE station_id = 'KBNA') kbna
FULL JOIN (FROM first_labels WHERE station_id = 'KJWN') kjwn USING (hour_start)
FULL JOIN calls USING (hour_start)
GROUP BY ALL
