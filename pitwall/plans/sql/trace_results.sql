-- Where every delivered result ended on its way into race_results.
WITH delivered AS (
    SELECT DISTINCT * FROM results
), marked AS (
    SELECT *, resultId > min(resultId) OVER (PARTITION BY file_date, raceId, driverId) AS duplicate FROM delivered
), rd AS (SELECT DISTINCT * FROM races),
   cd AS (SELECT DISTINCT * FROM circuits),
   dd AS (SELECT DISTINCT * FROM drivers),
   td AS (SELECT DISTINCT * FROM constructors), joined AS (
    SELECT r.resultId, r.file_date, r.raceId AS race_id, ra.year, ra.name AS race_name, ra.date, ra.time AS start,
           d.name.forename || ' ' || d.name.surname AS driver_name, d.number, c.location, d.nationality, r.position,
           co.name AS team, r.grid, r.fastestLap, r.time, r.points
    FROM marked r
    JOIN rd ra ON ra.raceId = r.raceId AND ra.file_date = r.file_date
    JOIN cd c ON c.circuitId = ra.circuitId AND c.file_date = r.file_date
    JOIN dd d ON d.driverId = r.driverId AND d.file_date = r.file_date
    JOIN td co ON co.constructorId = r.constructorId AND co.file_date = r.file_date
    WHERE NOT duplicate
), written AS (
    SELECT driver_name, race_id, file_date FROM (SELECT DISTINCT * EXCLUDE resultId FROM joined)
    WHERE driver_name IS NOT NULL GROUP BY ALL HAVING count(*) = 1
), named AS (
    SELECT DISTINCT resultId, file_date, race_id, driver_name FROM joined
)
SELECT m.file_date, m.resultId, m.raceId, m.driverId, m.points,
       CASE WHEN duplicate THEN 'duplicate' WHEN n.resultId IS NULL THEN 'unknown' WHEN w.file_date IS NULL THEN 'quarantined'
            WHEN later.file_date IS NOT NULL THEN 'replaced' ELSE 'current' END AS fate,
       later.file_date AS replaced_by
FROM marked m
LEFT JOIN named n ON n.resultId = m.resultId AND n.file_date = m.file_date AND NOT duplicate
LEFT JOIN written w ON w.driver_name = n.driver_name AND w.race_id = n.race_id AND w.file_date = n.file_date
LEFT JOIN (SELECT a.driver_name, a.race_id, a.file_date AS since, min(b.file_date) AS file_date
           FROM written a JOIN written b ON b.driver_name = a.driver_name AND b.race_id = a.race_id AND b.file_date > a.file_date
           GROUP BY ALL) later ON later.driver_name = w.driver_name AND later.race_id = w.race_id AND later.since = w.file_date
