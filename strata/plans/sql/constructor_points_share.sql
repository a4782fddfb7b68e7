-- Team points per season and share of the season's points.
WITH res AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY raceId, driverId ORDER BY resultId DESC) AS rn FROM results) WHERE rn = 1),
rc AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY raceId ORDER BY file_date DESC) AS rn FROM races) WHERE rn = 1),
rr AS (SELECT res.*, rc.year AS race_year, rc.round, rc.date AS race_date, rc.circuitId FROM res JOIN rc ON res.raceId = rc.raceId),
p AS (SELECT race_year, constructorId, sum(coalesce(CAST(points AS DOUBLE), 0)) AS points FROM rr GROUP BY ALL)
SELECT race_year, constructorId AS constructor_id, points,
       CASE WHEN sum(points) OVER (PARTITION BY race_year) <> 0
            THEN points / sum(points) OVER (PARTITION BY race_year) END AS share
FROM p
