-- Each team's share of the points awarded in a season.
WITH dedup AS (
    SELECT * FROM results
    QUALIFY row_number() OVER (PARTITION BY file_date, raceId, driverId ORDER BY resultId) = 1
), ingested AS (
    SELECT * FROM dedup
    QUALIFY row_number() OVER (PARTITION BY resultId, raceId ORDER BY file_date DESC) = 1
), seasons AS (
    SELECT DISTINCT raceId, year AS race_year FROM races WHERE file_date = (SELECT max(file_date) FROM races)
), per AS (
    SELECT race_year, constructorId, sum(points)::DOUBLE AS points
    FROM ingested JOIN seasons USING (raceId)
    GROUP BY race_year, constructorId
)
SELECT race_year, constructorId, points,
       CASE WHEN sum(points) OVER (PARTITION BY race_year) <> 0
            THEN points / sum(points) OVER (PARTITION BY race_year) END AS share
FROM per
