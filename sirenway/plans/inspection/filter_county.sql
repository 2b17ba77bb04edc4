-- The county's roads with their number of vertices.
SELECT xdsegid, county, frc, road_name,
       CASE WHEN geometry.type = 'LineString' THEN len(geometry.coordinates)::INT END AS points
FROM roads WHERE county = 'DAVIDSON'
