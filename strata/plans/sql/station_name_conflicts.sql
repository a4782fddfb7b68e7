-- Station ids seen under two or more names after trimming and NFC normalisation.
WITH o AS (
  SELECT start_station_id AS station_id, start_station_name AS name FROM trips
  UNION ALL SELECT end_station_id, end_station_name FROM trips
), k AS (
  SELECT station_id, nfc_normalize(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS compared
  FROM o WHERE station_id IS NOT NULL AND name IS NOT NULL
)
SELECT station_id, count(DISTINCT compared) AS names, count(*) AS occurrences
FROM k GROUP BY station_id HAVING count(DISTINCT compared) >= 2
