-- Every vertex of the county's road lines.
SELECT xdsegid, county, frc, road_name, k::INT AS vertex_idx,
       geometry.coordinates[k + 1][1] AS lon, geometry.coordinates[k + 1][2] AS lat
FROM roads, unnest(range(len(geometry.coordinates))) AS places(k)
WHERE county = 'DAVIDSON' AND geometry.type = 'LineString'
