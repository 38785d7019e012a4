-- Final calculated_race_results: top-ten finishes scored 10 to 1; a known key keeps the
-- attributes of its first insert and takes position and scores from its latest delivery.
WITH dedup AS (
    SELECT * FROM results
    QUALIFY row_number() OVER (PARTITION BY file_date, raceId, driverId ORDER BY resultId) = 1
), rd AS (SELECT DISTINCT * FROM races),
   cd AS (SELECT DISTINCT * FROM circuits),
   dd AS (SELECT DISTINCT * FROM drivers),
   td AS (SELECT DISTINCT * FROM constructors), scored_rows AS (
    SELECT DISTINCT ra.year AS race_year, co.name AS team_name, r.driverId AS driver_id,
           d.name.forename || ' ' || d.name.surname AS driver_name, r.raceId AS race_id, r.position,
           trunc(r.points)::INTEGER AS points, (11 - r.position)::INTEGER AS calculated_points, r.file_date
    FROM dedup r
    JOIN dd d ON d.driverId = r.driverId AND d.file_date = r.file_date
    JOIN td co ON co.constructorId = r.constructorId AND co.file_date = r.file_date
    JOIN rd ra ON ra.raceId = r.raceId AND ra.file_date = r.file_date
    WHERE r.position <= 10
), scored_ok AS (
    SELECT * FROM scored_rows QUALIFY count(*) OVER (PARTITION BY driver_id, race_id, file_date) = 1
), first_insert AS (
    SELECT * FROM scored_ok QUALIFY row_number() OVER (PARTITION BY driver_id, race_id ORDER BY file_date) = 1
), last_update AS (
    SELECT * FROM scored_ok QUALIFY row_number() OVER (PARTITION BY driver_id, race_id ORDER BY file_date DESC) = 1
), scored AS (
    SELECT f.race_year, f.team_name, f.driver_id, f.driver_name, f.race_id, l.position, l.points,
           l.calculated_points
    FROM first_insert f JOIN last_update l USING (driver_id, race_id)
)
SELECT * FROM scored
