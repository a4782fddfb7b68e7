-- Rides (distinct ride ids; each NULL-id row is a ride) per start station and UTC hour.
WITH rides AS (
  SELECT * FROM (SELECT DISTINCT ON (ride_id) * FROM trips WHERE ride_id IS NOT NULL)
  UNION ALL SELECT * FROM trips WHERE ride_id IS NULL
)
SELECT start_station_id, date_trunc('hour', timezone('UTC', started_at)) AS hour_start,
       count(*) AS departures,
       count(CASE WHEN member_casual = 'member' THEN 1 END) AS member_departures
FROM rides WHERE start_station_id IS NOT NULL
GROUP BY ALL
