-- Row count of each raw racing feed and the trip export.
SELECT 'circuits' AS feed, count(*) AS rows FROM circuits UNION ALL
SELECT 'races', count(*) FROM races UNION ALL
SELECT 'constructors', count(*) FROM constructors UNION ALL
SELECT 'drivers', count(*) FROM drivers UNION ALL
SELECT 'results', count(*) FROM results UNION ALL
SELECT 'pit_stops', count(*) FROM pit_stops UNION ALL
SELECT 'lap_times', count(*) FROM lap_times UNION ALL
SELECT 'qualifying', count(*) FROM qualifying UNION ALL
SELECT 'trips', count(*) FROM trips
