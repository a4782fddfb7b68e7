-- Rows failing each trip expectation, with the total row count.
WITH c AS (
  SELECT count(*) AS total,
    count(CASE WHEN ride_id IS NULL THEN 1 END) AS ride_id_present,
    count(CASE WHEN ended_at IS NULL THEN 1 END) AS end_present,
    count(CASE WHEN ended_at < started_at THEN 1 END) AS non_negative_duration,
    count(CASE WHEN started_at < TIMESTAMPTZ '2025-06-01 00:00:00+00'
                 OR started_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00' THEN 1 END) AS within_month,
    count(CASE WHEN start_station_name IS NULL THEN 1 END) AS start_station_known,
    count(CASE WHEN coalesce(start_station_name <> regexp_replace(start_station_name, '^\s+|\s+$', '', 'g'), false)
                 OR coalesce(end_station_name <> regexp_replace(end_station_name, '^\s+|\s+$', '', 'g'), false)
               THEN 1 END) AS name_trimmed
  FROM trips
), dup AS (
  SELECT coalesce(sum(n), 0) AS ride_id_once
  FROM (SELECT ride_id, count(*) AS n FROM trips WHERE ride_id IS NOT NULL GROUP BY ride_id HAVING count(*) >= 2)
)
SELECT e.expectation, CAST(e.failed AS BIGINT) AS failed, CAST(c.total AS BIGINT) AS total
FROM c, dup, LATERAL (VALUES
  ('ride_id_present', c.ride_id_present), ('ride_id_once', dup.ride_id_once),
  ('end_present', c.end_present), ('non_negative_duration', c.non_negative_duration),
  ('within_month', c.within_month), ('start_station_known', c.start_station_known),
  ('name_trimmed', c.name_trimmed)) AS e(expectation, failed)
