-- The version received last of each segment and time.
WITH versions AS (
    SELECT xd_id, measurement_tstamp, if(isnan(speed), NULL, speed) AS speed,
           if(isnan(congestion), NULL, congestion) AS congestion, received_at
    FROM traffic WHERE xd_id IS NOT NULL AND measurement_tstamp IS NOT NULL
)
SELECT * FROM versions
QUALIFY row_number() OVER (
    PARTITION BY xd_id, measurement_tstamp ORDER BY received_at DESC, speed NULLS LAST, congestion NULLS LAST
) = 1
