-- Incidents above the upper Tukey fence of their segment.
WITH calls AS (
    SELECT incident_id, xdsegid, response_time_sec FROM incidents WHERE NOT isnan(response_time_sec)
), quartiles AS (
    SELECT xdsegid, quantile_cont(response_time_sec, 0.25) AS q1_sec, quantile_cont(response_time_sec, 0.75) AS q3_sec
    FROM calls GROUP BY xdsegid HAVING count(*) >= 8
)
SELECT incident_id, xdsegid, response_time_sec, q1_sec, q3_sec, q3_sec + 1.5 * (q3_sec - q1_sec) AS limit_sec
FROM calls JOIN quartiles USING (xdsegid)
WHERE response_time_sec > limit_sec
