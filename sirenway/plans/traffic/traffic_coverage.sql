-- Rows, times, hours and longest gap of every segment on the map or in the feed.
WITH times AS (
    SELECT xd_id AS xdsegid, measurement_tstamp, count(*) AS copies, floor(epoch(measurement_tstamp))::BIGINT AS whole
    FROM traffic WHERE xd_id IS NOT NULL GROUP BY xd_id, measurement_tstamp
), reported AS (
    SELECT xdsegid, sum(copies)::BIGINT AS readings, count(measurement_tstamp) AS distinct_times,
           count(DISTINCT date_trunc('hour', measurement_tstamp)) AS covered_hours, max(gap) AS longest_gap_sec
    FROM (SELECT *, whole - lag(whole) OVER (PARTITION BY xdsegid ORDER BY measurement_tstamp) AS gap FROM times)
    GROUP BY xdsegid
)
SELECT xdsegid, roads.xdsegid IS NOT NULL AS on_map, coalesce(readings, 0) AS readings,
       coalesce(distinct_times, 0) AS distinct_times, coalesce(covered_hours, 0) AS covered_hours, longest_gap_sec
FROM roads FULL JOIN reported USING (xdsegid)
