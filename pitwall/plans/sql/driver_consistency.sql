-- Spread of clean laps per driver and race.
WITH lap_rows AS (
    SELECT DISTINCT * FROM lap_times WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND lap IS NOT NULL
), lap_ok AS (
    SELECT * FROM lap_rows QUALIFY count(*) OVER (PARTITION BY file_date, raceId, driverId, lap) = 1
), laps AS (
    SELECT * FROM lap_ok QUALIFY row_number() OVER (PARTITION BY raceId, driverId, lap ORDER BY file_date DESC) = 1
), timed AS (
    SELECT * FROM laps WHERE lap <> 1 AND milliseconds IS NOT NULL
), clean AS (
    SELECT * FROM timed QUALIFY milliseconds <= 1.5 * median(milliseconds) OVER (PARTITION BY raceId, driverId)
)
SELECT raceId, driverId, count(*) AS clean_laps, stddev_samp(milliseconds)::DOUBLE AS stddev_ms,
       (stddev_samp(milliseconds) / avg(milliseconds))::DOUBLE AS cv
FROM clean
GROUP BY raceId, driverId
HAVING count(*) >= 2
