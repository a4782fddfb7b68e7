-- Wins and the longest run of consecutive wins per winning driver.
WITH res AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY raceId, driverId ORDER BY resultId DESC) AS rn FROM results) WHERE rn = 1),
rc AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY raceId ORDER BY file_date DESC) AS rn FROM races) WHERE rn = 1),
rr AS (SELECT res.*, rc.year AS race_year, rc.round, rc.date AS race_date, rc.circuitId FROM res JOIN rc ON res.raceId = rc.raceId),
o AS (
  SELECT driverId, position = 1 AS win,
         row_number() OVER (PARTITION BY driverId ORDER BY race_year, round, raceId)
         - row_number() OVER (PARTITION BY driverId, position = 1 ORDER BY race_year, round, raceId) AS island
  FROM rr
), runs AS (SELECT driverId, island, count(*) AS n FROM o WHERE win GROUP BY ALL)
SELECT driverId AS driver_id, CAST(sum(n) AS BIGINT) AS wins, CAST(max(n) AS BIGINT) AS longest_streak
FROM runs GROUP BY driverId
