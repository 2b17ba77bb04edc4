-- First and last date with an incident on a drawable road of the county.
SELECT min(time_utc::DATE)::VARCHAR AS min_date, max(time_utc::DATE)::VARCHAR AS max_date,
       epoch(min(time_utc::DATE))::BIGINT AS min_epoch, epoch(max(time_utc::DATE))::BIGINT AS max_epoch
FROM incidents JOIN roads USING (xdsegid)
WHERE county = 'DAVIDSON' AND geometry.type = 'LineString' AND len(geometry.coordinates) > 0
