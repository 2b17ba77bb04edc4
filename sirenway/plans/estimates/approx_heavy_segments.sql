-- Segments with more than one in 2000 of the rows that name a segment.
SELECT xd_id, count(*) AS est_readings, sum(count(*)) OVER ()::BIGINT AS total_readings
FROM traffic WHERE xd_id IS NOT NULL GROUP BY xd_id
QUALIFY est_readings > total_readings / 2000
