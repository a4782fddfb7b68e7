-- Career totals per driver over conformed results with a race.
WITH res AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY raceId, driverId ORDER BY resultId DESC) AS rn FROM results) WHERE rn = 1),
rc AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY raceId ORDER BY file_date DESC) AS rn FROM races) WHERE rn = 1),
rr AS (SELECT res.*, rc.year AS race_year, rc.round, rc.date AS race_date, rc.circuitId FROM res JOIN rc ON res.raceId = rc.raceId)
SELECT driverId AS driver_id, min(race_year) AS first_season, max(race_year) AS last_season,
       count(DISTINCT raceId) AS races, count(CASE WHEN position = 1 THEN 1 END) AS wins,
       count(CASE WHEN position BETWEEN 1 AND 3 THEN 1 END) AS podiums, count(position) AS classified,
       sum(CAST(points AS DOUBLE)) AS points
FROM rr GROUP BY driverId
