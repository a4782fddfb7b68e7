-- Seasons (race years from any batch) of races whose results arrived in the latest results batch.
SELECT DISTINCT year AS race_year FROM races
WHERE raceId IN (SELECT raceId FROM results WHERE file_date = (SELECT max(file_date) FROM results))
  AND year IS NOT NULL
