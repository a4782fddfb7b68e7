-- Cars not classified per season and cause, in the latest wording of each status code.
WITH res AS (SELECT * FROM results QUALIFY row_number() OVER (PARTITION BY raceId, driverId ORDER BY resultId DESC) = 1),
rc AS (SELECT * FROM races QUALIFY row_number() OVER (PARTITION BY raceId ORDER BY file_date DESC) = 1),
st AS (SELECT * FROM status QUALIFY row_number() OVER (PARTITION BY statusId ORDER BY file_date DESC) = 1)
SELECT rc.year AS race_year, st.status AS cause, count(*) AS retirements
FROM res JOIN rc ON res.raceId = rc.raceId LEFT JOIN st ON res.statusId = st.statusId
WHERE res.position IS NULL GROUP BY ALL
