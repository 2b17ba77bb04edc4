-- Incidents and response times per county and local hour of the week.
WITH calls AS (
    SELECT county, timezone('America/Chicago', time_utc) AS local_time,
           if(isnan(response_time_sec), NULL, response_time_sec) AS response
    FROM incidents LEFT JOIN roads USING (xdsegid) WHERE time_utc IS NOT NULL
)
SELECT county, isodow(local_time)::INT AS local_weekday, hour(local_time)::INT AS local_hour, count(*) AS incidents,
       quantile_cont(response, 0.5) AS median_sec, quantile_cont(response, 0.9) AS p90_sec,
       avg((response <= 480)::INT) AS on_time_share
FROM calls GROUP BY ALL
