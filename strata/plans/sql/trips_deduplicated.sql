-- One row per distinct ride id, plus every row without a ride id.
SELECT * FROM (SELECT DISTINCT ON (ride_id) * FROM trips WHERE ride_id IS NOT NULL)
UNION ALL SELECT * FROM trips WHERE ride_id IS NULL
