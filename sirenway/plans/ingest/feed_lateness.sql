-- Delays between event and arrival, per feed and date of the event.
WITH arrivals AS (
    SELECT 'incidents' AS feed, time_utc AS happened, received_at FROM incidents
    UNION ALL SELECT 'weather', timestamp_utc, received_at FROM weather
    UNION ALL SELECT 'traffic', measurement_tstamp, received_at FROM traffic
), delays AS (
    SELECT *, (floor(epoch(received_at)) - floor(epoch(happened)))::BIGINT AS delay_sec
    FROM arrivals WHERE happened IS NOT NULL
)
SELECT feed, happened::DATE AS date, count(*) AS row_count, count(*) FILTER (delay_sec > 3600) AS late_rows,
       avg(delay_sec) AS avg_delay_sec, max(delay_sec) AS max_delay_sec, max(received_at) AS settled_at
FROM delays GROUP BY ALL
