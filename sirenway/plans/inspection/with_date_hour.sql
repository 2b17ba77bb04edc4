-- Every incident's date and hour.
SELECT incident_id, xdsegid, time_utc, time_utc::DATE AS date, hour(time_utc)::INT AS hour FROM incidents
