-- Every driver's points, wins and rank after each round of a season.
WITH res AS (SELECT * FROM results QUALIFY row_number() OVER (PARTITION BY raceId, driverId ORDER BY resultId DESC) = 1),
rc AS (SELECT * FROM races QUALIFY row_number() OVER (PARTITION BY raceId ORDER BY file_date DESC) = 1),
rr AS (SELECT res.*, rc.year AS race_year, rc.round FROM res JOIN rc ON res.raceId = rc.raceId),
tot AS (
  SELECT r.race_year, r.round, x.driverId AS driver_id, sum(coalesce(CAST(x.points AS DOUBLE), 0)) AS points,
         count(*) FILTER (x.position = 1) AS wins
  FROM (SELECT DISTINCT race_year, round FROM rr) r JOIN rr x ON x.race_year = r.race_year AND x.round <= r.round
  GROUP BY ALL
)
SELECT *, CAST(rank() OVER (PARTITION BY race_year, round ORDER BY points DESC, wins DESC) AS INT) AS rank FROM tot
