-- Dated batches present in any racing feed with the number of feeds holding rows.
WITH s AS (
  SELECT DISTINCT file_date, 'circuits' AS feed FROM circuits UNION ALL
  SELECT DISTINCT file_date, 'races' FROM races UNION ALL
  SELECT DISTINCT file_date, 'constructors' FROM constructors UNION ALL
  SELECT DISTINCT file_date, 'drivers' FROM drivers UNION ALL
  SELECT DISTINCT file_date, 'results' FROM results UNION ALL
  SELECT DISTINCT file_date, 'pit_stops' FROM pit_stops UNION ALL
  SELECT DISTINCT file_date, 'lap_times' FROM lap_times UNION ALL
  SELECT DISTINCT file_date, 'qualifying' FROM qualifying
)
SELECT file_date, CAST(count(DISTINCT feed) AS INTEGER) AS feeds FROM s
WHERE regexp_matches(substr(file_date, 1, 1), '^[0-9]$') GROUP BY file_date ORDER BY file_date
