-- Leader after every lap from cumulative lap times, with the gap to second.
WITH lap_rows AS (
    SELECT DISTINCT * FROM lap_times WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND lap IS NOT NULL
), lap_ok AS (
    SELECT * FROM lap_rows QUALIFY count(*) OVER (PARTITION BY file_date, raceId, driverId, lap) = 1
), laps AS (
    SELECT * FROM lap_ok QUALIFY row_number() OVER (PARTITION BY raceId, driverId, lap ORDER BY file_date DESC) = 1
), running AS (
    SELECT raceId, driverId, lap,
           sum(milliseconds::BIGINT) OVER w AS elapsed_ms,
           count(milliseconds) OVER w AS timed_laps
    FROM laps WHERE lap >= 1
    WINDOW w AS (PARTITION BY raceId, driverId ORDER BY lap ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), inrace AS (
    SELECT * FROM running WHERE timed_laps = lap
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY raceId, lap ORDER BY elapsed_ms, driverId) AS rn FROM inrace
)
SELECT raceId, lap,
       max(driverId) FILTER (WHERE rn = 1) AS leader,
       max(elapsed_ms) FILTER (WHERE rn = 1) AS elapsed_ms,
       max(elapsed_ms) FILTER (WHERE rn = 2) - max(elapsed_ms) FILTER (WHERE rn = 1) AS gap_ms
FROM ranked
GROUP BY raceId, lap
