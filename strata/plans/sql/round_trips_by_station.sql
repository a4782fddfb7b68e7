-- Rides per start station and those ending where they started.
WITH rides AS (
  SELECT * FROM (SELECT DISTINCT ON (ride_id) * FROM trips WHERE ride_id IS NOT NULL)
  UNION ALL SELECT * FROM trips WHERE ride_id IS NULL
)
SELECT start_station_id, count(*) AS rides,
       count(CASE WHEN end_station_id = start_station_id THEN 1 END) AS round_trips,
       count(CASE WHEN end_station_id = start_station_id THEN 1 END) / count(*) AS round_trip_share
FROM rides WHERE start_station_id IS NOT NULL GROUP BY ALL
