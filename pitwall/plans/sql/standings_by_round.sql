-- Every driver's points, wins, rank and distance to the leader after each round of a season.
WITH dedup AS (
    SELECT * FROM results
    QUALIFY row_number() OVER (PARTITION BY file_date, raceId, driverId ORDER BY resultId) = 1
), ingested AS (
    SELECT * FROM dedup
    QUALIFY row_number() OVER (PARTITION BY resultId, raceId ORDER BY file_date DESC) = 1
), calendar AS (
    SELECT DISTINCT raceId, year AS race_year, round FROM races
    WHERE file_date = (SELECT max(file_date) FROM races) AND year IS NOT NULL AND round IS NOT NULL
), scored AS (
    SELECT race_year, round, driverId, points::DOUBLE AS points, position FROM ingested JOIN calendar USING (raceId)
), rounds AS (
    SELECT DISTINCT race_year, round FROM scored
), totals AS (
    SELECT r.race_year, r.round, s.driverId, sum(s.points) AS points, count(*) FILTER (s.position = 1) AS wins
    FROM rounds r JOIN scored s ON s.race_year = r.race_year AND s.round <= r.round GROUP BY ALL
)
SELECT race_year, round, driverId, points, wins, rank() OVER (PARTITION BY race_year, round ORDER BY points DESC, wins DESC) AS rank,
       max(points) OVER (PARTITION BY race_year, round) - points AS points_behind
FROM totals
