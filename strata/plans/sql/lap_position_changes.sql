-- Laps, and laps gaining or losing a running position against the lap before.
WITH l AS (SELECT DISTINCT ON (raceId, driverId, lap) * FROM lap_times),
m AS (
  SELECT raceId, driverId, lap,
         CASE WHEN lag(lap) OVER w = lap - 1 THEN sign(position - lag(position) OVER w) END AS move
  FROM l WINDOW w AS (PARTITION BY raceId, driverId ORDER BY lap)
)
SELECT raceId AS race_id, driverId AS driver_id, count(DISTINCT lap) AS laps,
       count(CASE WHEN move < 0 THEN 1 END) AS gains, count(CASE WHEN move > 0 THEN 1 END) AS losses
FROM m GROUP BY ALL
