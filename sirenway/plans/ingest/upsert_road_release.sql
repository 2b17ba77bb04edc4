-- The road table with each segment's newest delivered line merged in.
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
), winners AS (
    SELECT * FROM features WHERE xdsegid IS NOT NULL AND len(line) >= 2
    QUALIFY row_number() OVER (PARTITION BY xdsegid ORDER BY received_at DESC, file_id DESC, feature_idx DESC) = 1
)
SELECT xdsegid, county, frc, road_name, len(line)::INT AS vertices, file_id,
       CASE WHEN xdsegid IN (SELECT xdsegid FROM roads) THEN 'replaced' ELSE 'inserted' END AS outcome
FROM winners
UNION ALL
SELECT xdsegid, county, frc, road_name,
       coalesce(CASE WHEN geometry.type = 'LineString' THEN len(geometry.coordinates) END, 0)::INT, NULL, 'kept'
FROM roads ANTI JOIN winners USING (xdsegid)
