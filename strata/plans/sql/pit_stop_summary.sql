-- Stops, total, fastest and slowest stop time per driver and race.
WITH s AS (SELECT DISTINCT ON (raceId, driverId, stop) * FROM pit_stops)
SELECT raceId AS race_id, driverId AS driver_id, count(DISTINCT stop) AS stops,
       CAST(sum(milliseconds) AS BIGINT) AS total_ms, min(milliseconds) AS fastest_ms, max(milliseconds) AS slowest_ms
FROM s GROUP BY ALL
