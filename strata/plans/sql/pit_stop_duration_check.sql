-- Stops whose duration text (ss.SSS or m:ss.SSS) disagrees with their milliseconds.
WITH s AS (SELECT DISTINCT ON (raceId, driverId, stop) * FROM pit_stops),
p AS (
  SELECT *, CAST(CASE
    WHEN regexp_full_match(duration, '[0-9]+\.[0-9]{3}')
      THEN CAST(split_part(duration, '.', 1) AS BIGINT) * 1000 + CAST(split_part(duration, '.', 2) AS BIGINT)
    WHEN regexp_full_match(duration, '[0-9]+:[0-5][0-9]\.[0-9]{3}')
      THEN CAST(split_part(duration, ':', 1) AS BIGINT) * 60000
           + CAST(split_part(split_part(duration, ':', 2), '.', 1) AS BIGINT) * 1000
           + CAST(split_part(duration, '.', 2) AS BIGINT)
  END AS INTEGER) AS parsed_ms FROM s
)
SELECT raceId AS race_id, driverId AS driver_id, stop, duration, milliseconds, parsed_ms FROM p
WHERE parsed_ms IS NULL OR milliseconds IS NULL OR parsed_ms <> milliseconds
