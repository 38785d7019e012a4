-- Mean qualifying position against mean finish per driver and season.
WITH dedup AS (
    SELECT * FROM results
    QUALIFY row_number() OVER (PARTITION BY file_date, raceId, driverId ORDER BY resultId) = 1
), ingested AS (
    SELECT * FROM dedup
    QUALIFY row_number() OVER (PARTITION BY resultId, raceId ORDER BY file_date DESC) = 1
), seasons AS (
    SELECT DISTINCT raceId, year AS race_year FROM races WHERE file_date = (SELECT max(file_date) FROM races)
), res AS (
    SELECT raceId, driverId, race_year, position AS r_pos FROM ingested JOIN seasons USING (raceId)
    QUALIFY row_number() OVER (PARTITION BY raceId, driverId ORDER BY resultId) = 1
), q_rows AS (
    SELECT DISTINCT * FROM qualifying WHERE qualifyId IS NOT NULL AND raceId IS NOT NULL
), q_ok AS (
    SELECT * FROM q_rows QUALIFY count(*) OVER (PARTITION BY file_date, qualifyId, raceId) = 1
), q_ingested AS (
    SELECT * FROM q_ok QUALIFY row_number() OVER (PARTITION BY qualifyId, raceId ORDER BY file_date DESC) = 1
), quali AS (
    SELECT raceId, driverId, position AS q_pos FROM q_ingested
    QUALIFY row_number() OVER (PARTITION BY raceId, driverId ORDER BY qualifyId) = 1
)
SELECT race_year, driverId, count(*) AS pairs, avg(q_pos)::DOUBLE AS avg_qualifying,
       avg(r_pos)::DOUBLE AS avg_finish
FROM res JOIN quali USING (raceId, driverId)
WHERE q_pos IS NOT NULL AND r_pos IS NOT NULL
GROUP BY race_year, driverId
