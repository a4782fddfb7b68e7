-- Per (race, driver): the row of the latest batch carrying the pair, highest result id within it.
WITH b AS (
  SELECT *, row_number() OVER (PARTITION BY raceId, driverId ORDER BY file_date DESC, resultId DESC) AS rn FROM results
)
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id, number, grid,
       position, positionText AS position_text, positionOrder AS position_order, points, laps, time, milliseconds,
       fastestLap AS fastest_lap, rank, fastestLapTime AS fastest_lap_time, fastestLapSpeed AS fastest_lap_speed, file_date
FROM b WHERE rn = 1
