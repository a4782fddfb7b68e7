-- Per UTC start day and start station name as written: exact rounded mean minutes
-- and the count of non-NULL ride ids.
WITH t AS (
  SELECT CAST(timezone('UTC', started_at) AS DATE) AS trip_start_date, start_station_name, ride_id,
         CAST(floor(epoch(ended_at)) - floor(epoch(started_at)) AS BIGINT) AS s
  FROM trips
), a AS (
  SELECT trip_start_date, start_station_name, sum(s) AS sm, count(s) AS n,
         count(ride_id) AS total_trips
  FROM t GROUP BY trip_start_date, start_station_name
)
SELECT trip_start_date, start_station_name,
       CASE WHEN n > 0 THEN sign(sm) * ((200 * abs(sm) + 60 * n) // (120 * n)) / 100.0 END
         AS avg_trip_duration_mins,
       CAST(total_trips AS BIGINT) AS total_trips
FROM a
