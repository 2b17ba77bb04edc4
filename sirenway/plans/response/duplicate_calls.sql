-- Chains of a segment's incidents that follow each other within 120 seconds.
WITH marked AS (
    SELECT *, xdsegid IS NULL OR NOT coalesce(epoch_us(time_utc) - lag(epoch_us(time_utc)) OVER (
        PARTITION BY xdsegid ORDER BY time_utc, incident_id
    ) <= 120000000, false) AS begins
    FROM incidents
), numbered AS (
    SELECT *, sum(begins::INT) OVER (ORDER BY xdsegid, time_utc, incident_id) AS chain FROM marked
)
SELECT incident_id, first(incident_id) OVER (PARTITION BY chain ORDER BY time_utc, incident_id) AS first_incident_id,
       count(*) OVER (PARTITION BY chain) AS group_size, NOT begins AS is_repeat
FROM numbered
