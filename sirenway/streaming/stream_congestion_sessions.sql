-- Chains of a segment's heavy readings that follow each other within 900 seconds.
WITH times AS (
    SELECT xd_id, measurement_tstamp AS measured, count(*) AS copies, max(congestion) AS congestion
    FROM traffic
    WHERE xd_id IS NOT NULL AND measurement_tstamp IS NOT NULL AND congestion >= 0.5 AND NOT isnan(congestion)
    GROUP BY ALL
), marked AS (
    SELECT *, epoch_us(measured) - lag(epoch_us(measured)) OVER (PARTITION BY xd_id ORDER BY measured) AS pause
    FROM times
), numbered AS (
    SELECT *, count(*) FILTER (pause > 900000000) OVER (PARTITION BY xd_id ORDER BY measured) AS spell FROM marked
)
SELECT xd_id, min(measured) AS start_time, max(measured) AS end_time, sum(copies)::BIGINT AS readings,
       max(congestion) AS peak_congestion
FROM numbered GROUP BY xd_id, spell
