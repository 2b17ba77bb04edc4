-- Rows and filled values of every column of the four inputs, with types as Spark spells them.
WITH counts AS (
    SELECT 'incidents' AS table_name, count(*) AS row_count, unnest([
        {'name': 'incident_id', 'kind': 'bigint', 'filled': count(incident_id)},
        {'name': 'xdsegid', 'kind': 'bigint', 'filled': count(xdsegid)},
        {'name': 'time_utc', 'kind': 'timestamp', 'filled': count(time_utc)},
        {'name': 'response_time_sec', 'kind': 'double', 'filled': count(*) FILTER (NOT isnan(response_time_sec))},
        {'name': 'latitude', 'kind': 'double', 'filled': count(*) FILTER (NOT isnan(latitude))},
        {'name': 'longitude', 'kind': 'double', 'filled': count(*) FILTER (NOT isnan(longitude))},
        {'name': 'received_at', 'kind': 'timestamp', 'filled': count(received_at)}
    ]) AS counted FROM incidents
    UNION ALL
    SELECT 'weather' AS table_name, count(*) AS row_count, unnest([
        {'name': 'station_id', 'kind': 'string', 'filled': count(station_id)},
        {'name': 'timestamp_utc', 'kind': 'timestamp', 'filled': count(timestamp_utc)},
        {'name': 'description', 'kind': 'string', 'filled': count(description)},
        {'name': 'temp_c', 'kind': 'double', 'filled': count(*) FILTER (NOT isnan(temp_c))},
        {'name': 'precip_mm', 'kind': 'double', 'filled': count(*) FILTER (NOT isnan(precip_mm))},
        {'name': 'wind_mps', 'kind': 'double', 'filled': count(*) FILTER (NOT isnan(wind_mps))},
        {'name': 'vis_km', 'kind': 'double', 'filled': count(*) FILTER (NOT isnan(vis_km))},
        {'name': 'received_at', 'kind': 'timestamp', 'filled': count(received_at)}
    ]) AS counted FROM weather
    UNION ALL
    SELECT 'traffic' AS table_name, count(*) AS row_count, unnest([
        {'name': 'xd_id', 'kind': 'bigint', 'filled': count(xd_id)},
        {'name': 'measurement_tstamp', 'kind': 'timestamp', 'filled': count(measurement_tstamp)},
        {'name': 'speed', 'kind': 'double', 'filled': count(*) FILTER (NOT isnan(speed))},
        {'name': 'congestion', 'kind': 'double', 'filled': count(*) FILTER (NOT isnan(congestion))},
        {'name': 'received_at', 'kind': 'timestamp', 'filled': count(received_at)}
    ]) AS counted FROM traffic
    UNION ALL
    SELECT 'roads' AS table_name, count(*) AS row_count, unnest([
        {'name': 'xdsegid', 'kind': 'bigint', 'filled': count(xdsegid)},
        {'name': 'county', 'kind': 'string', 'filled': count(county)},
        {'name': 'frc', 'kind': 'int', 'filled': count(frc)},
        {'name': 'road_name', 'kind': 'string', 'filled': count(road_name)},
        {'name': 'geometry', 'kind': 'struct<type:string,coordinates:array<array<double>>>',
         'filled': count(geometry)}
    ]) AS counted FROM roads
)
SELECT table_name, counted.name AS column_name, counted.kind AS data_type, row_count, counted.filled AS non_null
FROM counts
