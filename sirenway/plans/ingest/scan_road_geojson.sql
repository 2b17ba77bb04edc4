-- One row per feature of the well-formed road documents.
WITH documents AS (
    SELECT file_id, received_at, CASE WHEN json_valid(body) THEN body::JSON END AS document FROM road_files
), listed AS (
    SELECT file_id, received_at, json_extract(document, '$.features[*]') AS items
    FROM documents
    WHERE (document ->> 'type') = 'FeatureCollection' AND json_type(document, '$.features') = 'ARRAY'
), features AS (
    SELECT file_id, received_at, feature_idx,
           (feature ->> '$.properties.XDSegID')::BIGINT AS xdsegid, feature ->> '$.properties.County' AS county,
           (feature ->> '$.properties.FRC')::INT AS frc, feature ->> '$.properties.RoadName' AS road_name,
           feature ->> '$.geometry.type' AS geometry_type,
           CASE WHEN geometry_type = 'LineString' THEN (feature -> '$.geometry.coordinates')::DOUBLE[][] END AS line
    FROM (SELECT *, unnest(items) AS feature, unnest(range(len(items)))::INT AS feature_idx FROM listed)
)
SELECT file_id, feature_idx, xdsegid, county, frc, road_name, geometry_type, len(line)::INT AS vertices,
       line[1][1] AS start_lon, line[1][2] AS start_lat, line[-1][1] AS end_lon, line[-1][2] AS end_lat
FROM features
