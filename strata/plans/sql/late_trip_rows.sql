-- Rows starting before 2025-06-01 UTC with whole days early, rounded down.
SELECT ride_id, started_at, start_station_name,
       CAST(floor((epoch(TIMESTAMPTZ '2025-06-01 00:00:00+00') - epoch(started_at)) / 86400) AS INTEGER)
         AS days_early
FROM trips WHERE started_at < TIMESTAMPTZ '2025-06-01 00:00:00+00'
