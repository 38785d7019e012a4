-- Places gained from grid to finish per driver and season (classified, grid > 0).
WITH dedup AS (
    SELECT * FROM results
    QUALIFY row_number() OVER (PARTITION BY file_date, raceId, driverId ORDER BY resultId) = 1
), ingested AS (
    SELECT * FROM dedup
    QUALIFY row_number() OVER (PARTITION BY resultId, raceId ORDER BY file_date DESC) = 1
), seasons AS (
    SELECT DISTINCT raceId, year AS race_year FROM races WHERE file_date = (SELECT max(file_date) FROM races)
)
SELECT race_year, driverId, count(*) AS races, avg(grid - position)::DOUBLE AS avg_gain,
       max(grid - position)::INTEGER AS best_gain
FROM ingested JOIN seasons USING (raceId)
WHERE position IS NOT NULL AND grid > 0
GROUP BY race_year, driverId
