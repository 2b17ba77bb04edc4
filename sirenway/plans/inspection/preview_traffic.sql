-- The first twenty readings by time, segment, speed and congestion.
WITH readings AS (
    SELECT xd_id AS xdsegid, measurement_tstamp, if(isnan(speed), NULL, speed) AS speed,
           if(isnan(congestion), NULL, congestion) AS congestion
    FROM traffic
)
SELECT row_number() OVER (
           ORDER BY measurement_tstamp NULLS LAST, xdsegid NULLS LAST, speed NULLS LAST, congestion NULLS LAST
       )::INT AS row_no,
       *, measurement_tstamp::DATE AS date, hour(measurement_tstamp)::INT AS hour
FROM readings QUALIFY row_no <= 20
