-- Official race time against the sum of distinct lap times per conformed result.
WITH res AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY raceId, driverId ORDER BY resultId DESC) AS rn FROM results) WHERE rn = 1),
laps AS (
  SELECT raceId, driverId, count(*) AS laps_timed,
         CASE WHEN count(milliseconds) = count(*) THEN sum(CAST(milliseconds AS BIGINT)) END AS lap_sum_ms
  FROM (SELECT DISTINCT ON (raceId, driverId, lap) * FROM lap_times) GROUP BY ALL
)
SELECT res.raceId AS race_id, res.driverId AS driver_id, res.milliseconds, laps.laps_timed,
       CAST(laps.lap_sum_ms AS BIGINT) AS lap_sum_ms,
       CAST(res.milliseconds - laps.lap_sum_ms AS BIGINT) AS diff_ms, laps.laps_timed = res.laps AS laps_match
FROM res JOIN laps ON res.raceId = laps.raceId AND res.driverId = laps.driverId
WHERE res.milliseconds IS NOT NULL
