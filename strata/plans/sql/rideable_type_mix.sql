-- Rides per (bike type, rider type) and their share of all rides.
WITH rides AS (
  SELECT * FROM (SELECT DISTINCT ON (ride_id) * FROM trips WHERE ride_id IS NOT NULL)
  UNION ALL SELECT * FROM trips WHERE ride_id IS NULL
), p AS (SELECT rideable_type, member_casual, count(*) AS rides FROM rides GROUP BY ALL)
SELECT rideable_type, member_casual, rides, rides / sum(rides) OVER () AS share FROM p
