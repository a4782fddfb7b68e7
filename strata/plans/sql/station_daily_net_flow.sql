-- Departures per start station and UTC start day, arrivals per end station and UTC end day.
WITH rides AS (
  SELECT * FROM (SELECT DISTINCT ON (ride_id) * FROM trips WHERE ride_id IS NOT NULL)
  UNION ALL SELECT * FROM trips WHERE ride_id IS NULL
), f AS (
  SELECT start_station_id AS station_id, CAST(timezone('UTC', started_at) AS DATE) AS day, 1 AS d, 0 AS a
  FROM rides WHERE start_station_id IS NOT NULL
  UNION ALL
  SELECT end_station_id, CAST(timezone('UTC', ended_at) AS DATE), 0, 1
  FROM rides WHERE end_station_id IS NOT NULL AND ended_at IS NOT NULL
)
SELECT station_id, day, CAST(sum(d) AS BIGINT) AS departures, CAST(sum(a) AS BIGINT) AS arrivals,
       CAST(sum(a) - sum(d) AS BIGINT) AS net
FROM f GROUP BY station_id, day
