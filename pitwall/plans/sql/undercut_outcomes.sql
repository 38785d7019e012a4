-- Stops made before the car directly ahead made its own, with the place and time they gained.
WITH lap_rows AS (
    SELECT DISTINCT * FROM lap_times WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND lap IS NOT NULL
), lap_ok AS (
    SELECT * FROM lap_rows QUALIFY count(*) OVER (PARTITION BY file_date, raceId, driverId, lap) = 1
), laps AS (
    SELECT raceId, driverId, lap, milliseconds AS ms,
           CASE WHEN regexp_full_match(position, '[0-9]+') THEN TRY_CAST(position AS BIGINT) END AS place
    FROM lap_ok QUALIFY row_number() OVER (PARTITION BY raceId, driverId, lap ORDER BY file_date DESC) = 1
), stop_rows AS (
    SELECT DISTINCT * FROM pit_stops WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND stop IS NOT NULL
), stop_ok AS (
    SELECT * FROM stop_rows QUALIFY count(*) OVER (PARTITION BY file_date, raceId, driverId, stop) = 1
), stops AS (
    SELECT * FROM stop_ok QUALIFY row_number() OVER (PARTITION BY raceId, driverId, stop ORDER BY file_date DESC) = 1
), s AS (
    SELECT DISTINCT raceId, driverId, lap FROM stops WHERE lap IS NOT NULL
), met AS (
    SELECT s.raceId, s.driverId, s.lap AS stop_lap, min(r.driverId) AS rivalId
    FROM s JOIN laps d ON d.raceId = s.raceId AND d.driverId = s.driverId AND d.lap = s.lap - 1
    JOIN laps r ON r.raceId = s.raceId AND r.lap = s.lap - 1 AND r.place = d.place - 1
    GROUP BY ALL HAVING count(*) = 1
), attempts AS (
    SELECT m.*, min(s.lap) AS rival_stop_lap
    FROM met m JOIN s ON s.raceId = m.raceId AND s.driverId = m.rivalId AND s.lap >= m.stop_lap
    GROUP BY ALL HAVING min(s.lap) > m.stop_lap
), spans AS (
    SELECT a.raceId, a.driverId, a.stop_lap, l.driverId AS car, count(l.ms) AS timed, sum(l.ms) AS ms,
           max(l.place) FILTER (l.lap = a.rival_stop_lap + 1) AS place
    FROM attempts a JOIN laps l ON l.raceId = a.raceId AND l.driverId IN (a.driverId, a.rivalId)
         AND l.lap BETWEEN a.stop_lap AND a.rival_stop_lap + 1
    GROUP BY ALL
)
SELECT a.raceId, a.driverId, a.stop_lap, a.rivalId, a.rival_stop_lap, d.place < r.place AS gained_place,
       CASE WHEN d.timed = rival_stop_lap - a.stop_lap + 2 AND r.timed = rival_stop_lap - a.stop_lap + 2
            THEN CAST(r.ms - d.ms AS BIGINT) END AS gained_ms
FROM attempts a
LEFT JOIN spans d ON d.raceId = a.raceId AND d.driverId = a.driverId AND d.stop_lap = a.stop_lap AND d.car = a.driverId
LEFT JOIN spans r ON r.raceId = a.raceId AND r.driverId = a.driverId AND r.stop_lap = a.stop_lap AND r.car = a.rivalId
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.raceId = a.raceId AND s.driverId = a.driverId
                  AND s.lap > a.stop_lap AND s.lap <= a.rival_stop_lap)
