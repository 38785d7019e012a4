-- Share of a team's starts per season that end unclassified.
WITH dedup AS (
    SELECT * FROM results
    QUALIFY row_number() OVER (PARTITION BY file_date, raceId, driverId ORDER BY resultId) = 1
), ingested AS (
    SELECT * FROM dedup
    QUALIFY row_number() OVER (PARTITION BY resultId, raceId ORDER BY file_date DESC) = 1
), seasons AS (
    SELECT DISTINCT raceId, year AS race_year FROM races WHERE file_date = (SELECT max(file_date) FROM races)
)
SELECT race_year, constructorId, count(*) AS starts,
       count(*) FILTER (WHERE position IS NULL) AS unclassified,
       (count(*) FILTER (WHERE position IS NULL))::DOUBLE / count(*) AS dnf_rate
FROM ingested JOIN seasons USING (raceId)
GROUP BY race_year, constructorId
