-- Each season's rank-1 teams from the maintained team standings.
WITH dedup AS (
    SELECT * FROM results
    QUALIFY row_number() OVER (PARTITION BY file_date, raceId, driverId ORDER BY resultId) = 1
), rd AS (SELECT DISTINCT * FROM races),
   cd AS (SELECT DISTINCT * FROM circuits),
   dd AS (SELECT DISTINCT * FROM drivers),
   td AS (SELECT DISTINCT * FROM constructors), batch AS (
    SELECT DISTINCT r.raceId AS race_id, ra.year AS race_year, ra.name AS race_name,
           CASE WHEN ra.date IS NOT NULL
                 AND regexp_full_match(ra.time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                THEN CAST(ra.date AS TIMESTAMP) + CAST(ra.time AS INTERVAL) END AS race_date,
           d.name.forename || ' ' || d.name.surname AS driver_name, d.number AS driver_number,
           c.location AS circuit_location, d.nationality AS driver_nationality, r.position,
           co.name AS team, r.grid, r.fastestLap AS fastest_lap, r.time AS race_time, r.points, r.file_date
    FROM dedup r
    JOIN rd ra ON ra.raceId = r.raceId AND ra.file_date = r.file_date
    JOIN cd c ON c.circuitId = ra.circuitId AND c.file_date = r.file_date
    JOIN dd d ON d.driverId = r.driverId AND d.file_date = r.file_date
    JOIN td co ON co.constructorId = r.constructorId AND co.file_date = r.file_date
), good AS (
    SELECT * FROM batch WHERE driver_name IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY driver_name, race_id, file_date) = 1
), deliveries AS (
    SELECT DISTINCT file_date AS e FROM good
), touched AS (
    SELECT DISTINCT file_date AS e, race_year FROM good WHERE race_year IS NOT NULL
), snap AS (
    SELECT d.e, g.* FROM deliveries d JOIN good g ON g.file_date <= d.e
    QUALIFY row_number() OVER (PARTITION BY d.e, g.driver_name, g.race_id ORDER BY g.file_date DESC) = 1
), computed AS (
    SELECT s.e, s.race_year, s.team, sum(s.points)::DOUBLE AS total_points,
           count(*) FILTER (WHERE s.position = 1) AS wins
    FROM snap s JOIN touched t ON t.e = s.e AND t.race_year = s.race_year
    GROUP BY s.e, s.race_year, s.team
), ranked AS (
    SELECT *, (rank() OVER (PARTITION BY e, race_year ORDER BY total_points DESC, wins DESC))::INTEGER AS rank
    FROM computed
), standings AS (
    SELECT race_year, team, total_points, wins, rank FROM ranked
    QUALIFY row_number() OVER (PARTITION BY race_year, team ORDER BY e DESC) = 1
)
SELECT race_year, team, total_points, wins FROM standings WHERE rank = 1
