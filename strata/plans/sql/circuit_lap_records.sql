-- The fastest race lap(s) ever at each circuit.
WITH rc AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY raceId ORDER BY file_date DESC) AS rn FROM races) WHERE rn = 1),
l AS (SELECT DISTINCT ON (raceId, driverId, lap) * FROM lap_times),
j AS (SELECT rc.circuitId, l.raceId, rc.year, l.driverId, l.lap, l.milliseconds FROM l JOIN rc ON l.raceId = rc.raceId)
SELECT circuitId AS circuit_id, raceId AS race_id, year AS race_year, driverId AS driver_id, lap, milliseconds
FROM j QUALIFY milliseconds = min(milliseconds) OVER (PARTITION BY circuitId)
