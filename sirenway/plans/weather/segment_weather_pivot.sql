-- Each segment's mean response under each of the twelve labels.
WITH pairs AS (
    SELECT i.incident_id, i.xdsegid, i.time_utc::DATE AS date, w.description,
           if(isnan(i.response_time_sec), NULL, i.response_time_sec) AS response
    FROM incidents i
    LEFT JOIN weather w
      ON w.station_id IN ('KBNA', 'KJWN') AND date_trunc('hour', w.timestamp_utc) = date_trunc('hour', i.time_utc)
)
SELECT xdsegid,
       avg(response) FILTER (description = 'Clear Sky') AS clear_sky,
       avg(response) FILTER (description = 'Few clouds') AS few_clouds,
       avg(response) FILTER (description = 'Scattered clouds') AS scattered_clouds,
       avg(response) FILTER (description = 'Broken clouds') AS broken_clouds,
       avg(response) FILTER (description = 'Overcast clouds') AS overcast_clouds,
       avg(response) FILTER (description = 'Light rain') AS light_rain,
       avg(response) FILTER (description = 'Moderate rain') AS moderate_rain,
       avg(response) FILTER (description = 'Heavy rain') AS heavy_rain,
       avg(response) FILTER (description = 'Mix snow/rain') AS mix_snow_rain,
       avg(response) FILTER (description = 'Light snow') AS light_snow,
       avg(response) FILTER (description = 'Snow') AS snow,
       avg(response) FILTER (description = 'Heavy snow') AS heavy_snow
FROM pairs WHERE xdsegid IS NOT NULL GROUP BY xdsegid
