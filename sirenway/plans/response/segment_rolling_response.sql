-- Each segment's daily mean, its mean within ten days, and its previous day with incidents.
WITH calls AS (
    SELECT xdsegid, time_utc::DATE AS date, response_time_sec AS response
    FROM incidents WHERE xdsegid IS NOT NULL AND time_utc IS NOT NULL AND NOT isnan(response_time_sec)
), daily AS (
    SELECT xdsegid, date, avg(response) AS day_avg_sec FROM calls GROUP BY ALL
)
SELECT d.xdsegid, d.date, d.day_avg_sec, count(*) AS window_incidents, avg(c.response) AS window_avg_sec,
       lag(d.date) OVER by_date AS previous_date, lag(d.day_avg_sec) OVER by_date AS previous_avg_sec
FROM daily d JOIN calls c ON c.xdsegid = d.xdsegid AND abs(c.date - d.date) <= 10
GROUP BY d.xdsegid, d.date, d.day_avg_sec
WINDOW by_date AS (PARTITION BY d.xdsegid ORDER BY d.date)
