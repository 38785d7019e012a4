-- Career summary per driver over results as ingested, seasons from the latest races delivery.
WITH dedup AS (
    SELECT * FROM results
    QUALIFY row_number() OVER (PARTITION BY file_date, raceId, driverId ORDER BY resultId) = 1
), ingested AS (
    SELECT * FROM dedup
    QUALIFY row_number() OVER (PARTITION BY resultId, raceId ORDER BY file_date DESC) = 1
), seasons AS (
    SELECT DISTINCT raceId, year AS race_year FROM races WHERE file_date = (SELECT max(file_date) FROM races)
)
SELECT driverId,
       count(*) AS starts,
       count(*) FILTER (WHERE position = 1) AS wins,
       count(*) FILTER (WHERE position BETWEEN 1 AND 3) AS podiums,
       sum(points)::DOUBLE AS points,
       min(race_year) AS first_season,
       max(race_year) AS last_season,
       count(*) FILTER (WHERE position IS NULL) AS retirements
FROM ingested JOIN seasons USING (raceId)
GROUP BY driverId
