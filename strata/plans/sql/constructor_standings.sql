-- Season constructor table over the five conformed tables: points, wins, competition rank.
WITH res AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY raceId, driverId ORDER BY resultId DESC) AS rn FROM results) WHERE rn = 1),
rc AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY raceId ORDER BY file_date DESC) AS rn FROM races) WHERE rn = 1),
ci AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY circuitId ORDER BY file_date DESC) AS rn FROM circuits) WHERE rn = 1),
dr AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY driverId ORDER BY file_date DESC) AS rn FROM drivers) WHERE rn = 1),
co AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY constructorId ORDER BY file_date DESC) AS rn FROM constructors) WHERE rn = 1),
rr AS (SELECT res.raceId AS race_id, rc.year AS race_year, dr.name.forename || ' ' || dr.name.surname AS driver_name, dr.nationality AS driver_nationality, co.name AS team, res.points, res.position, res.file_date FROM res JOIN rc ON res.raceId = rc.raceId JOIN ci ON rc.circuitId = ci.circuitId JOIN dr ON res.driverId = dr.driverId JOIN co ON res.constructorId = co.constructorId),
agg AS (
  SELECT race_year, team, sum(CAST(points AS DOUBLE)) AS total_points,
         CAST(count(CASE WHEN position = 1 THEN 1 END) AS BIGINT) AS wins
  FROM rr GROUP BY ALL
)
SELECT *, CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC NULLS LAST, wins DESC) AS INTEGER) AS rank
FROM agg
