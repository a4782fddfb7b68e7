-- Races per season and circuit with first and last race date, from the latest race snapshot.
WITH rc AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY raceId ORDER BY file_date DESC) AS rn FROM races) WHERE rn = 1)
SELECT year AS race_year, circuitId AS circuit_id, count(DISTINCT raceId) AS races,
       min(date) AS first_date, max(date) AS last_date
FROM rc GROUP BY ALL
