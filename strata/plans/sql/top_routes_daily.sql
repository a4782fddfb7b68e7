-- Routes ranked by rides within each UTC day, rank 10 or better (ties kept).
WITH rides AS (
  SELECT * FROM (SELECT DISTINCT ON (ride_id) * FROM trips WHERE ride_id IS NOT NULL)
  UNION ALL SELECT * FROM trips WHERE ride_id IS NULL
), p AS (
  SELECT CAST(timezone('UTC', started_at) AS DATE) AS day, start_station_id, end_station_id, count(*) AS rides
  FROM rides WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL GROUP BY ALL
), r AS (SELECT *, CAST(rank() OVER (PARTITION BY day ORDER BY rides DESC) AS INTEGER) AS rank FROM p)
SELECT * FROM r WHERE rank <= 10
