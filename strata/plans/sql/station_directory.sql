-- Most frequent name and median position of every station over all starts and ends of rides.
WITH r AS (
  SELECT DISTINCT ON (ride_id) * FROM trips WHERE ride_id IS NOT NULL
  UNION ALL SELECT * FROM trips WHERE ride_id IS NULL
), u AS (
  SELECT start_station_id AS station_id, start_station_name AS name, start_lat AS lat, start_lng AS lng FROM r
  UNION ALL SELECT end_station_id, end_station_name, end_lat, end_lng FROM r
), n AS (
  SELECT station_id, nfc_normalize(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS name, count(*) AS uses
  FROM u GROUP BY ALL
), best AS (
  SELECT station_id, name FROM n WHERE name <> ''
  QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY uses DESC, name) = 1
)
SELECT u.station_id, any_value(best.name) AS name, median(lat) AS lat, median(lng) AS lng, count(*) AS uses
FROM u LEFT JOIN best USING (station_id) WHERE u.station_id IS NOT NULL GROUP BY u.station_id
