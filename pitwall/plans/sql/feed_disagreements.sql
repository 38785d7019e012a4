-- Cars on which the fact feeds contradict each other, one row per car and issue.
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
), quali_rows AS (
    SELECT DISTINCT * FROM qualifying WHERE qualifyId IS NOT NULL AND raceId IS NOT NULL
), quali_ok AS (
    SELECT * FROM quali_rows QUALIFY count(*) OVER (PARTITION BY file_date, qualifyId, raceId) = 1
), quali_all AS (
    SELECT * FROM quali_ok QUALIFY row_number() OVER (PARTITION BY qualifyId, raceId ORDER BY file_date DESC) = 1
), quali AS (
    SELECT * FROM quali_all QUALIFY row_number() OVER (PARTITION BY raceId, driverId ORDER BY qualifyId) = 1
), finish AS (
    SELECT * FROM ingested QUALIFY row_number() OVER (PARTITION BY raceId, driverId ORDER BY resultId) = 1
), timed AS (
    SELECT raceId, driverId, count(*) AS n, count_if(position = '1') AS led, min(milliseconds) AS best FROM laps GROUP BY ALL
), stopped AS (
    SELECT raceId, driverId, count(*) AS n, sum(milliseconds)::BIGINT AS ms FROM stops GROUP BY ALL
)
SELECT raceId, driverId, 'laps_without_result' AS issue, NULL::BIGINT AS result_value, n AS feed_value FROM timed ANTI JOIN finish USING (raceId, driverId)
UNION ALL SELECT raceId, driverId, 'stops_without_result', NULL, n FROM stopped ANTI JOIN finish USING (raceId, driverId)
UNION ALL SELECT raceId, driverId, 'lap_count', laps, coalesce(n, 0) FROM finish LEFT JOIN timed USING (raceId, driverId)
    WHERE raceId IN (SELECT raceId FROM timed) AND laps <> coalesce(n, 0)
UNION ALL SELECT raceId, driverId, 'team', f.constructorId, q.constructorId FROM finish f JOIN quali q USING (raceId, driverId)
    WHERE f.constructorId <> q.constructorId
