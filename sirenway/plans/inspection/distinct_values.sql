-- The dates that have map points, as slider positions and captions.
SELECT DISTINCT time_utc::DATE AS date, epoch(time_utc::DATE)::BIGINT AS epoch_sec, time_utc::DATE::VARCHAR AS caption
FROM incidents JOIN roads USING (xdsegid)
WHERE time_utc IS NOT NULL AND county = 'DAVIDSON' AND geometry.type = 'LineString' AND len(geometry.coordinates) > 0
