-- Points, wins and distinct drivers per season and driver nationality.
WITH dedup AS (
    SELECT * FROM results
    QUALIFY row_number() OVER (PARTITION BY file_date, raceId, driverId ORDER BY resultId) = 1
), ingested AS (
    SELECT * FROM dedup
    QUALIFY row_number() OVER (PARTITION BY resultId, raceId ORDER BY file_date DESC) = 1
), seasons AS (
    SELECT DISTINCT raceId, year AS race_year FROM races WHERE file_date = (SELECT max(file_date) FROM races)
), nat AS (
    SELECT DISTINCT driverId, nationality FROM drivers WHERE file_date = (SELECT max(file_date) FROM drivers)
)
SELECT race_year, nationality, count(DISTINCT driverId) AS drivers, sum(points)::DOUBLE AS points,
       count(*) FILTER (WHERE position = 1) AS wins
FROM ingested JOIN seasons USING (raceId) JOIN nat USING (driverId)
GROUP BY race_year, nationality
