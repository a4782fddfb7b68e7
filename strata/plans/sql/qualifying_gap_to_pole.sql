-- Best valid session time (m:ss.SSS) per car and its gap to the race's fastest.
WITH q AS (
  SELECT qualifyId, raceId, driverId,
    CAST(least(
      CASE WHEN regexp_full_match(q1, '[0-9]+:[0-5][0-9]\.[0-9]{3}') THEN CAST(split_part(q1, ':', 1) AS BIGINT) * 60000 + CAST(split_part(split_part(q1, ':', 2), '.', 1) AS BIGINT) * 1000 + CAST(split_part(q1, '.', 2) AS BIGINT) END,
      CASE WHEN regexp_full_match(q2, '[0-9]+:[0-5][0-9]\.[0-9]{3}') THEN CAST(split_part(q2, ':', 1) AS BIGINT) * 60000 + CAST(split_part(split_part(q2, ':', 2), '.', 1) AS BIGINT) * 1000 + CAST(split_part(q2, '.', 2) AS BIGINT) END,
      CASE WHEN regexp_full_match(q3, '[0-9]+:[0-5][0-9]\.[0-9]{3}') THEN CAST(split_part(q3, ':', 1) AS BIGINT) * 60000 + CAST(split_part(split_part(q3, ':', 2), '.', 1) AS BIGINT) * 1000 + CAST(split_part(q3, '.', 2) AS BIGINT) END
    ) AS INTEGER) AS best_ms
  FROM qualifying
)
SELECT qualifyId AS qualify_id, raceId AS race_id, driverId AS driver_id, best_ms,
       CAST(best_ms - min(best_ms) OVER (PARTITION BY raceId) AS INTEGER) AS gap_ms
FROM q
