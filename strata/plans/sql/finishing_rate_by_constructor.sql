-- Entries, classified finishes and finishing rate per season and team.
WITH res AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY raceId, driverId ORDER BY resultId DESC) AS rn FROM results) WHERE rn = 1),
rc AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY raceId ORDER BY file_date DESC) AS rn FROM races) WHERE rn = 1),
rr AS (SELECT res.*, rc.year AS race_year, rc.round, rc.date AS race_date, rc.circuitId FROM res JOIN rc ON res.raceId = rc.raceId)
SELECT race_year, constructorId AS constructor_id, count(*) AS entries, count(position) AS classified,
       count(position) / count(*) AS finish_rate
FROM rr GROUP BY ALL
