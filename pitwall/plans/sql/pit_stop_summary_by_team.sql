-- Pit stop counts and stationary times per team and season.
WITH stop_rows AS (
    SELECT DISTINCT * FROM pit_stops WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND stop IS NOT NULL
), stop_ok AS (
    SELECT * FROM stop_rows QUALIFY count(*) OVER (PARTITION BY file_date, raceId, driverId, stop) = 1
), stops AS (
    SELECT * FROM stop_ok QUALIFY row_number() OVER (PARTITION BY raceId, driverId, stop ORDER BY file_date DESC) = 1
), dedup AS (
    SELECT * FROM results
    QUALIFY row_number() OVER (PARTITION BY file_date, raceId, driverId ORDER BY resultId) = 1
), ingested AS (
    SELECT * FROM dedup
    QUALIFY row_number() OVER (PARTITION BY resultId, raceId ORDER BY file_date DESC) = 1
), team AS (
    SELECT raceId, driverId, constructorId FROM ingested
    QUALIFY row_number() OVER (PARTITION BY raceId, driverId ORDER BY resultId) = 1
), seasons AS (
    SELECT DISTINCT raceId, year AS race_year FROM races WHERE file_date = (SELECT max(file_date) FROM races)
)
SELECT race_year, constructorId, count(*) AS stops, avg(milliseconds)::DOUBLE AS mean_ms,
       median(milliseconds)::DOUBLE AS median_ms, max(milliseconds) AS longest_ms
FROM stops JOIN team USING (raceId, driverId) JOIN seasons USING (raceId)
GROUP BY race_year, constructorId
