-- Each segment's number of moving readings and its latest one.
WITH moving AS (
    SELECT xd_id, measurement_tstamp, speed, if(isnan(congestion), NULL, congestion) AS congestion, received_at
    FROM traffic
    WHERE speed > 0 AND NOT isnan(speed) AND xd_id IS NOT NULL AND measurement_tstamp IS NOT NULL
)
SELECT xd_id, count(*) OVER (PARTITION BY xd_id) AS readings, measurement_tstamp, speed, congestion
FROM moving
QUALIFY row_number() OVER (
    PARTITION BY xd_id ORDER BY measurement_tstamp DESC, received_at DESC, speed, congestion NULLS LAST
) = 1
