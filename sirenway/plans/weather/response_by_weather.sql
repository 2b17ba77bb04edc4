-- The distribution of response times per label, compared with a clear sky.
WITH labelled AS (
    SELECT DISTINCT i.incident_id, i.xdsegid, i.time_utc, i.response_time_sec AS response, w.description
    FROM incidents i
    JOIN weather w
      ON w.station_id IN ('KBNA', 'KJWN') AND date_trunc('hour', w.timestamp_utc) = date_trunc('hour', i.time_utc)
    WHERE NOT isnan(i.response_time_sec) AND w.description IS NOT NULL
), labels AS (
    SELECT description, count(*) AS incidents, avg(response) AS avg_response_time_sec,
           stddev_samp(response) AS stddev_sec,
           quantile_cont(response, 0.5) AS median_sec, quantile_cont(response, 0.9) AS p90_sec
    FROM labelled GROUP BY ALL
)
SELECT l.*, l.avg_response_time_sec / nullif(c.avg_response_time_sec, 0) AS ratio_to_clear,
       CASE WHEN l.description <> 'Clear Sky' THEN
           (l.avg_response_time_sec - c.avg_response_time_sec)
           / nullif(sqrt(pow(l.stddev_sec, 2) / l.incidents + pow(c.stddev_sec, 2) / c.incidents), 0)
       END AS welch_t
FROM labels l LEFT JOIN labels c ON c.description = 'Clear Sky'
