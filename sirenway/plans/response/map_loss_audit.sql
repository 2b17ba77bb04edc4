-- Incidents per date and first reason why the maps lose them.
WITH judged AS (
    SELECT i.time_utc::DATE AS date,
           CASE WHEN i.xdsegid IS NULL THEN 'no_segment'
                WHEN r.xdsegid IS NULL THEN 'unknown_segment'
                WHEN r.county IS DISTINCT FROM 'DAVIDSON' THEN 'other_county'
                WHEN (r.geometry.type = 'LineString' AND len(r.geometry.coordinates) > 0) IS NOT TRUE THEN 'no_vertices'
                WHEN i.time_utc IS NULL THEN 'no_time'
                WHEN i.response_time_sec IS NULL OR isnan(i.response_time_sec) THEN 'no_response'
                WHEN NOT EXISTS (
                    FROM weather w
                    WHERE w.station_id IN ('KBNA', 'KJWN') AND w.description IS NOT NULL
                      AND date_trunc('hour', w.timestamp_utc) = date_trunc('hour', i.time_utc)
                ) THEN 'no_weather'
                ELSE 'complete' END AS reason
    FROM incidents i LEFT JOIN roads r ON r.xdsegid = i.xdsegid
)
SELECT date, reason, count(*) AS incidents, count(*) / sum(count(*)) OVER (PARTITION BY date) AS day_share
FROM judged GROUP BY date, reason
