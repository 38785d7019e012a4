-- Where every car with laps stands after its last one.
WITH lap_rows AS (
    SELECT DISTINCT * FROM lap_times WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND lap IS NOT NULL
), lap_ok AS (
    SELECT * FROM lap_rows QUALIFY count(*) OVER (PARTITION BY file_date, raceId, driverId, lap) = 1
), laps AS (
    SELECT * FROM lap_ok QUALIFY row_number() OVER (PARTITION BY raceId, driverId, lap ORDER BY file_date DESC) = 1
), stop_rows AS (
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
    SELECT * FROM ingested QUALIFY row_number() OVER (PARTITION BY raceId, driverId ORDER BY resultId) = 1
), running AS (
    SELECT raceId, driverId, lap, sum(milliseconds) OVER car AS elapsed, count(milliseconds) OVER car AS timed
    FROM laps WHERE lap >= 1 WINDOW car AS (PARTITION BY raceId, driverId ORDER BY lap)
), placed AS (
    SELECT *, elapsed - min(elapsed) OVER (PARTITION BY raceId, lap) AS gap FROM running WHERE timed = lap
), last AS (
    SELECT * FROM laps QUALIFY row_number() OVER (PARTITION BY raceId, driverId ORDER BY lap DESC) = 1
)
SELECT l.raceId, l.driverId, l.lap AS last_lap, l.position, CAST(p.gap AS BIGINT) AS gap_ms, t.constructorId,
       (SELECT count(*) FROM stops s WHERE s.raceId = l.raceId AND s.driverId = l.driverId) AS stops,
       l.lap - (SELECT max(s.lap) FROM stops s WHERE s.raceId = l.raceId AND s.driverId = l.driverId AND s.lap <= l.lap) AS laps_since_stop
FROM last l LEFT JOIN placed p ON p.raceId = l.raceId AND p.driverId = l.driverId AND p.lap = l.lap
LEFT JOIN team t ON t.raceId = l.raceId AND t.driverId = l.driverId
