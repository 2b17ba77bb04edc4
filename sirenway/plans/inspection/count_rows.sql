-- The number of rows of each input.
SELECT 'incidents' AS table_name, count(*) AS row_count FROM incidents
UNION ALL SELECT 'weather', count(*) FROM weather
UNION ALL SELECT 'traffic', count(*) FROM traffic
UNION ALL SELECT 'roads', count(*) FROM roads
