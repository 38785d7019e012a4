-- The most frequent winner or winners at each circuit.
WITH dedup AS (
    SELECT * FROM results
    QUALIFY row_number() OVER (PARTITION BY file_date, raceId, driverId ORDER BY resultId) = 1
), ingested AS (
    SELECT * FROM dedup
    QUALIFY row_number() OVER (PARTITION BY resultId, raceId ORDER BY file_date DESC) = 1
), latest_races AS (
    SELECT DISTINCT raceId, circuitId FROM races WHERE file_date = (SELECT max(file_date) FROM races)
), latest_circuits AS (
    SELECT DISTINCT circuitId, name FROM circuits WHERE file_date = (SELECT max(file_date) FROM circuits)
), per AS (
    SELECT circuitId, driverId, count(*) AS wins
    FROM ingested JOIN latest_races USING (raceId)
    WHERE position = 1
    GROUP BY circuitId, driverId
)
SELECT per.circuitId, per.driverId, c.name AS circuit_name, per.wins
FROM per LEFT JOIN latest_circuits c ON c.circuitId = per.circuitId
QUALIFY per.wins = max(per.wins) OVER (PARTITION BY per.circuitId)
