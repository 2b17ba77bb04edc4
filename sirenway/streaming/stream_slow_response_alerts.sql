-- Counties and three-hour windows with three incidents or more and a mean response above 480 seconds.
WITH windowed AS (
    SELECT county, response_time_sec, date_trunc('hour', time_utc) - to_hours(unnest([0, 1, 2])) AS window_start
    FROM incidents JOIN roads USING (xdsegid)
    WHERE time_utc IS NOT NULL AND NOT isnan(response_time_sec) AND county IS NOT NULL
)
SELECT county, window_start, window_start + INTERVAL 3 HOUR AS window_end, count(*) AS incidents,
       avg(response_time_sec) AS avg_response_time_sec
FROM windowed GROUP BY ALL HAVING count(*) >= 3 AND avg(response_time_sec) > 480
