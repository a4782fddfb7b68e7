-- Per UTC start day: max, min and mean trip minutes rounded half away from zero
-- on whole seconds, and the count of non-NULL ride ids.
WITH t AS (
  SELECT CAST(timezone('UTC', started_at) AS DATE) AS trip_start_date, ride_id,
         CAST(floor(epoch(ended_at)) - floor(epoch(started_at)) AS BIGINT) AS s
  FROM trips
), a AS (
  SELECT trip_start_date, max(s) AS mx, min(s) AS mn, sum(s) AS sm, count(s) AS n,
         count(ride_id) AS total_trips
  FROM t GROUP BY trip_start_date
)
SELECT trip_start_date,
       sign(mx) * ((200 * abs(mx) + 60) // 120) / 100.0 AS max_trip_duration_mins,
       sign(mn) * ((200 * abs(mn) + 60) // 120) / 100.0 AS min_trip_duration_mins,
       CASE WHEN n > 0 THEN sign(sm) * ((200 * abs(sm) + 60 * n) // (120 * n)) / 100.0 END
         AS avg_trip_duration_mins,
       CAST(total_trips AS BIGINT) AS total_trips
FROM a
