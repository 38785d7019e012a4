-- Length, mean lap time and time lost per lap of every stint between pit stops.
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
), stop_laps AS (
    SELECT DISTINCT raceId, driverId, lap FROM stops WHERE lap IS NOT NULL
), placed AS (
    SELECT l.*, 1 + (SELECT count(*) FROM stop_laps s WHERE s.raceId = l.raceId AND s.driverId = l.driverId AND s.lap < l.lap) AS stint,
           l.lap <> 1 AND l.milliseconds IS NOT NULL AND NOT EXISTS (
               SELECT 1 FROM stop_laps s WHERE s.raceId = l.raceId AND s.driverId = l.driverId AND s.lap IN (l.lap, l.lap - 1)) AS pace
    FROM laps l WHERE raceId IN (SELECT raceId FROM stops)
), found AS (
    SELECT raceId, driverId, stint, min(lap) AS first_lap, max(lap) AS last_lap, count(*) AS laps, count_if(pace) AS pace_laps,
           avg(milliseconds) FILTER (pace) AS mean_ms, regr_slope(milliseconds, lap) FILTER (pace) AS slope
    FROM placed GROUP BY ALL
)
SELECT * EXCLUDE slope, CASE WHEN pace_laps > 1 THEN CASE WHEN abs(slope) < 0.001 THEN 0 ELSE slope END END AS slope_ms
FROM found
