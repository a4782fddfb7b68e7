-- Rides and unrounded mean minutes per UTC day and rider type.
WITH rides AS (
  SELECT * FROM (SELECT DISTINCT ON (ride_id) * FROM trips WHERE ride_id IS NOT NULL)
  UNION ALL SELECT * FROM trips WHERE ride_id IS NULL
)
SELECT CAST(timezone('UTC', started_at) AS DATE) AS day, member_casual, count(*) AS rides,
       avg(floor(epoch(ended_at)) - floor(epoch(started_at))) / 60.0 AS avg_duration_mins
FROM rides GROUP BY ALL
