-- The fastest timed lap(s) of each race.
WITH l AS (SELECT DISTINCT ON (raceId, driverId, lap) * FROM lap_times)
SELECT raceId AS race_id, driverId AS driver_id, lap, milliseconds, time FROM l
QUALIFY milliseconds = min(milliseconds) OVER (PARTITION BY raceId)
