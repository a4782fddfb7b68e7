-- (raceId, driverId) pairs on two or more raw result rows.
SELECT raceId, driverId, count(*) AS rows, count(DISTINCT resultId) AS result_ids, count(DISTINCT file_date) AS batches
FROM results GROUP BY ALL HAVING count(*) >= 2
