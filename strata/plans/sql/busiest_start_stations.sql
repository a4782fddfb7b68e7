-- The start stations ranked 20 or better by rides, with their share of all rides.
WITH rides AS (
  SELECT * FROM (SELECT DISTINCT ON (ride_id) * FROM trips WHERE ride_id IS NOT NULL)
  UNION ALL SELECT * FROM trips WHERE ride_id IS NULL
), p AS (SELECT start_station_id, count(*) AS rides FROM rides GROUP BY ALL),
r AS (
  SELECT start_station_id, rides, CAST(rank() OVER (ORDER BY rides DESC) AS INTEGER) AS rank,
         rides / (SELECT sum(rides) FROM p) AS share
  FROM p WHERE start_station_id IS NOT NULL
)
SELECT * FROM r WHERE rank <= 20
