-- Linear and rank correlation of response time with each measure, over incident-report pairs.
WITH measures(measure) AS (
    VALUES ('temp_c'), ('precip_mm'), ('wind_mps'), ('vis_km')
), pairs AS (
    SELECT unnest(['temp_c', 'precip_mm', 'wind_mps', 'vis_km']) AS measure,
           unnest([temp_c, precip_mm, wind_mps, vis_km]) AS x, i.response_time_sec AS y
    FROM incidents i
    JOIN weather w
      ON w.station_id IN ('KBNA', 'KJWN') AND date_trunc('hour', w.timestamp_utc) = date_trunc('hour', i.time_utc)
), ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY measure ORDER BY x) + (count(*) OVER (PARTITION BY measure, x) - 1) / 2 AS rank_x,
           rank() OVER (PARTITION BY measure ORDER BY y) + (count(*) OVER (PARTITION BY measure, y) - 1) / 2 AS rank_y
    FROM pairs WHERE NOT isnan(x) AND NOT isnan(y)
)
SELECT measure, count(x) AS pairs,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(rank_x, rank_y) END AS spearman
FROM measures LEFT JOIN ranked USING (measure) GROUP BY measure
