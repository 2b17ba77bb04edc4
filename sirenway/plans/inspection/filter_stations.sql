-- The chosen stations' reports.
SELECT station_id, timestamp_utc, description FROM weather WHERE station_id IN ('KBNA', 'KJWN')
