-- Child rows with a non-NULL reference that matches no parent id, per relationship.
WITH rel AS (
  SELECT 'races' AS child, 'circuitId' AS "column", 'circuits' AS parent, circuitId AS ref, circuitId IN (SELECT circuitId FROM circuits WHERE circuitId IS NOT NULL) AS ok FROM races
  UNION ALL SELECT 'results', 'raceId', 'races', raceId, raceId IN (SELECT raceId FROM races WHERE raceId IS NOT NULL) FROM results
  UNION ALL SELECT 'results', 'driverId', 'drivers', driverId, driverId IN (SELECT driverId FROM drivers WHERE driverId IS NOT NULL) FROM results
  UNION ALL SELECT 'results', 'constructorId', 'constructors', constructorId, constructorId IN (SELECT constructorId FROM constructors WHERE constructorId IS NOT NULL) FROM results
  UNION ALL SELECT 'qualifying', 'raceId', 'races', raceId, raceId IN (SELECT raceId FROM races WHERE raceId IS NOT NULL) FROM qualifying
  UNION ALL SELECT 'qualifying', 'driverId', 'drivers', driverId, driverId IN (SELECT driverId FROM drivers WHERE driverId IS NOT NULL) FROM qualifying
  UNION ALL SELECT 'qualifying', 'constructorId', 'constructors', constructorId, constructorId IN (SELECT constructorId FROM constructors WHERE constructorId IS NOT NULL) FROM qualifying
  UNION ALL SELECT 'lap_times', 'raceId', 'races', raceId, raceId IN (SELECT raceId FROM races WHERE raceId IS NOT NULL) FROM lap_times
  UNION ALL SELECT 'lap_times', 'driverId', 'drivers', driverId, driverId IN (SELECT driverId FROM drivers WHERE driverId IS NOT NULL) FROM lap_times
  UNION ALL SELECT 'pit_stops', 'raceId', 'races', raceId, raceId IN (SELECT raceId FROM races WHERE raceId IS NOT NULL) FROM pit_stops
  UNION ALL SELECT 'pit_stops', 'driverId', 'drivers', driverId, driverId IN (SELECT driverId FROM drivers WHERE driverId IS NOT NULL) FROM pit_stops
), keys AS (SELECT DISTINCT child, "column", parent FROM rel)
SELECT k.child, k."column", k.parent,
       count(r.ref) AS orphan_rows, count(DISTINCT r.ref) AS orphan_values
FROM keys k LEFT JOIN rel r ON r.child = k.child AND r."column" = k."column" AND r.ref IS NOT NULL AND NOT r.ok
GROUP BY ALL
