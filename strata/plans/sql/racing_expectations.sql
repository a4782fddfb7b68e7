-- Raw racing rows failing each named expectation, with each feed's total.
SELECT 'circuits' AS feed, 'id_present' AS expectation, count(CASE WHEN circuitId IS NULL THEN 1 END) AS failed, count(*) AS total FROM circuits
UNION ALL SELECT 'races', 'id_present', count(CASE WHEN raceId IS NULL THEN 1 END), count(*) FROM races
UNION ALL SELECT 'races', 'start_time_valid', count(CASE WHEN NOT coalesce(regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'), false) THEN 1 END), count(*) FROM races
UNION ALL SELECT 'constructors', 'id_present', count(CASE WHEN constructorId IS NULL THEN 1 END), count(*) FROM constructors
UNION ALL SELECT 'drivers', 'id_present', count(CASE WHEN driverId IS NULL THEN 1 END), count(*) FROM drivers
UNION ALL SELECT 'results', 'id_present', count(CASE WHEN resultId IS NULL THEN 1 END), count(*) FROM results
UNION ALL SELECT 'results', 'points_present', count(CASE WHEN points IS NULL THEN 1 END), count(*) FROM results
UNION ALL SELECT 'pit_stops', 'id_present', count(CASE WHEN raceId IS NULL THEN 1 END), count(*) FROM pit_stops
UNION ALL SELECT 'pit_stops', 'stop_under_minute', count(CASE WHEN milliseconds >= 60000 THEN 1 END), count(*) FROM pit_stops
UNION ALL SELECT 'lap_times', 'id_present', count(CASE WHEN raceId IS NULL THEN 1 END), count(*) FROM lap_times
UNION ALL SELECT 'lap_times', 'milliseconds_present', count(CASE WHEN milliseconds IS NULL THEN 1 END), count(*) FROM lap_times
UNION ALL SELECT 'qualifying', 'id_present', count(CASE WHEN qualifyId IS NULL THEN 1 END), count(*) FROM qualifying
