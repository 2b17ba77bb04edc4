-- Mean speed per five-minute slot, with gaps of up to five slots interpolated.
WITH moving AS (
    SELECT xd_id, measurement_tstamp, speed, if(isnan(congestion), NULL, congestion) AS congestion
    FROM traffic
    WHERE speed > 0 AND NOT isnan(speed) AND xd_id IS NOT NULL AND measurement_tstamp IS NOT NULL
), observed AS (
    SELECT xd_id, floor(epoch(measurement_tstamp) / 300)::BIGINT AS slot, avg(speed) AS speed, count(*) AS readings
    FROM moving GROUP BY ALL
), gaps AS (
    SELECT *, lead(slot) OVER in_order - slot AS stride, lead(speed) OVER in_order AS next_speed
    FROM observed WINDOW in_order AS (PARTITION BY xd_id ORDER BY slot)
    QUALIFY stride <= 6
)
SELECT xd_id, to_timestamp(slot * 300) AS slot_start, speed, readings FROM observed
UNION ALL
SELECT xd_id, to_timestamp((slot + step) * 300), speed + (next_speed - speed) * step / stride, 0
FROM (SELECT *, unnest(range(1, stride)) AS step FROM gaps)
