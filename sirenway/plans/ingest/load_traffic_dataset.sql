-- Totals of the traffic feed per date.
SELECT measurement_tstamp::DATE AS date, count(*) AS readings, count(DISTINCT xd_id) AS segments,
       count(*) FILTER (speed > 0 AND NOT isnan(speed)) AS moving,
       min(measurement_tstamp) AS first_time, max(measurement_tstamp) AS last_time
FROM traffic GROUP BY ALL
