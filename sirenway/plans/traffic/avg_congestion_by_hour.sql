-- Rows and mean congestion per date and hour.
SELECT measurement_tstamp::DATE AS date, hour(measurement_tstamp)::INT AS hour, count(*) AS readings,
       avg(if(isnan(congestion), NULL, congestion)) AS avg_congestion
FROM traffic GROUP BY ALL
