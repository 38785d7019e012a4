-- Seasons with a race_results row written by the latest delivery.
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
), final AS (
    SELECT * FROM good
    QUALIFY row_number() OVER (PARTITION BY driver_name, race_id ORDER BY file_date DESC) = 1
), latest AS (
    SELECT max(file_date) AS d FROM (SELECT file_date FROM circuits UNION ALL SELECT file_date FROM races
        UNION ALL SELECT file_date FROM constructors UNION ALL SELECT file_date FROM drivers
        UNION ALL SELECT file_date FROM results UNION ALL SELECT file_date FROM pit_stops
        UNION ALL SELECT file_date FROM lap_times UNION ALL SELECT file_date FROM qualifying)
)
SELECT DISTINCT race_year FROM final
WHERE file_date = (SELECT d FROM latest) AND race_year IS NOT NULL
