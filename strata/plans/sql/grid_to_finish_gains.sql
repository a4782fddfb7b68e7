-- Places gained from grid to finish for each conformed result.
WITH res AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY raceId, driverId ORDER BY resultId DESC) AS rn FROM results) WHERE rn = 1)
SELECT raceId AS race_id, driverId AS driver_id, grid, position,
       CAST(CASE WHEN position IS NOT NULL AND grid > 0 THEN grid - position END AS INTEGER) AS places_gained
FROM res
