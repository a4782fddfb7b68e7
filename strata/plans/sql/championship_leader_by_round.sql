-- Drivers holding the largest season total after each occurring (season, round).
WITH res AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY raceId, driverId ORDER BY resultId DESC) AS rn FROM results) WHERE rn = 1),
rc AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY raceId ORDER BY file_date DESC) AS rn FROM races) WHERE rn = 1),
rr AS (SELECT res.*, rc.year AS race_year, rc.round, rc.date AS race_date, rc.circuitId FROM res JOIN rc ON res.raceId = rc.raceId),
rounds AS (SELECT DISTINCT race_year, round FROM rr),
tot AS (
  SELECT r.race_year, r.round, x.driverId, sum(coalesce(CAST(x.points AS DOUBLE), 0)) AS points
  FROM rounds r JOIN rr x ON x.race_year = r.race_year AND x.round <= r.round
  GROUP BY ALL
)
SELECT race_year, round, driverId AS driver_id, points FROM tot
QUALIFY points = max(points) OVER (PARTITION BY race_year, round)
