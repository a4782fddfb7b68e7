-- Laps, median and fastest lap of each car between pit stops, in races with any stop.
WITH l AS (
  SELECT raceId, driverId, lap, min(milliseconds) AS ms FROM lap_times
  WHERE raceId IN (SELECT raceId FROM pit_stops) GROUP BY ALL
), s AS (
  SELECT l.*, 1 + (SELECT count(DISTINCT p.lap) FROM pit_stops p
                   WHERE p.raceId = l.raceId AND p.driverId = l.driverId AND p.lap < l.lap) AS stint
  FROM l
)
SELECT raceId AS race_id, driverId AS driver_id, stint, min(lap) AS first_lap, max(lap) AS last_lap,
       count(*) AS laps, median(ms) AS median_lap_ms, min(ms) AS fastest_lap_ms
FROM s GROUP BY raceId, driverId, stint
