-- What earlier races said about the driver, team and circuit before each race.
WITH dedup AS (
    SELECT * FROM results
    QUALIFY row_number() OVER (PARTITION BY file_date, raceId, driverId ORDER BY resultId) = 1
), ingested AS (
    SELECT * FROM dedup
    QUALIFY row_number() OVER (PARTITION BY resultId, raceId ORDER BY file_date DESC) = 1
), finish AS (
    SELECT * FROM ingested QUALIFY row_number() OVER (PARTITION BY raceId, driverId ORDER BY resultId) = 1
), known AS (
    SELECT DISTINCT raceId, year, date, circuitId FROM races
    WHERE file_date = (SELECT max(file_date) FROM races) AND year IS NOT NULL AND date IS NOT NULL
), entries AS (
    SELECT raceId, driverId, constructorId, grid, position, points, year, date, circuitId FROM finish JOIN known USING (raceId)
), own AS (
    SELECT e.raceId, e.driverId, count(*) AS starts, avg((b.position IS NULL)::INT) AS retirement_rate,
           sum(b.points::DOUBLE) FILTER (b.year = e.year) AS season_points,
           avg(b.position) FILTER (b.circuitId = e.circuitId) AS circuit_finish, min(e.date - b.date) AS days_since_race
    FROM entries e JOIN entries b ON b.driverId = e.driverId AND b.date < e.date GROUP BY ALL
), team AS (
    SELECT e.raceId, e.driverId, sum(b.points::DOUBLE) AS team_season_points
    FROM entries e JOIN entries b ON b.constructorId = e.constructorId AND b.year = e.year AND b.date < e.date GROUP BY ALL
)
SELECT e.raceId, e.driverId, constructorId, grid, position, points, coalesce(starts, 0) AS starts, retirement_rate,
       coalesce(season_points, 0) AS season_points, coalesce(team_season_points, 0) AS team_season_points,
       circuit_finish, days_since_race
FROM entries e LEFT JOIN own USING (raceId, driverId) LEFT JOIN team USING (raceId, driverId)
