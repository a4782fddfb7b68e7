-- First win per driver (by race date, then race id) and age in completed years.
WITH res AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY raceId, driverId ORDER BY resultId DESC) AS rn FROM results) WHERE rn = 1),
rc AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY raceId ORDER BY file_date DESC) AS rn FROM races) WHERE rn = 1),
rr AS (SELECT res.*, rc.year AS race_year, rc.round, rc.date AS race_date, rc.circuitId FROM res JOIN rc ON res.raceId = rc.raceId),
dr AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY driverId ORDER BY file_date DESC) AS rn FROM drivers) WHERE rn = 1),
w AS (
  SELECT driverId, raceId, race_date,
         row_number() OVER (PARTITION BY driverId ORDER BY race_date ASC NULLS LAST, raceId) AS k
  FROM rr WHERE position = 1
)
SELECT w.driverId AS driver_id, w.raceId AS race_id, w.race_date,
       CAST(year(w.race_date) - year(dr.dob)
            - CASE WHEN month(w.race_date) < month(dr.dob)
                     OR (month(w.race_date) = month(dr.dob) AND day(w.race_date) < day(dr.dob)) THEN 1 ELSE 0 END
            AS INTEGER) AS age_years
FROM w LEFT JOIN dr ON w.driverId = dr.driverId WHERE w.k = 1
