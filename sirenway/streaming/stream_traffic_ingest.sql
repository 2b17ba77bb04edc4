-- Per date: distinct readings, their repeats, and rows without a segment or time.
WITH marked AS (
    SELECT measurement_tstamp::DATE AS date, xd_id IS NOT NULL AND measurement_tstamp IS NOT NULL AS keyed,
           (xd_id, measurement_tstamp, if(isnan(speed), NULL, speed),
            if(isnan(congestion), NULL, congestion)) AS reading
    FROM traffic
)
SELECT date, count(DISTINCT reading) FILTER (keyed) AS stored_rows,
       count(*) FILTER (keyed) - stored_rows AS repeat_rows, count(*) FILTER (NOT keyed) AS rejected_rows
FROM marked GROUP BY date
