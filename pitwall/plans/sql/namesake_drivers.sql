-- Full names held by two or more driver ids, and races where two of them met.
WITH dedup AS (
    SELECT * FROM results
    QUALIFY row_number() OVER (PARTITION BY file_date, raceId, driverId ORDER BY resultId) = 1
), ingested AS (
    SELECT * FROM dedup
    QUALIFY row_number() OVER (PARTITION BY resultId, raceId ORDER BY file_date DESC) = 1
), named AS (
    SELECT DISTINCT driverId, name.forename || ' ' || name.surname AS driver_name
    FROM drivers WHERE file_date = (SELECT max(file_date) FROM drivers)
), shared AS (
    SELECT driver_name, list_sort(list(DISTINCT driverId)) AS driver_ids
    FROM named WHERE driver_name IS NOT NULL GROUP BY driver_name HAVING count(DISTINCT driverId) >= 2
), met AS (
    SELECT s.driver_name, i.raceId
    FROM shared s JOIN named n ON n.driver_name = s.driver_name JOIN ingested i ON i.driverId = n.driverId
    GROUP BY s.driver_name, i.raceId HAVING count(DISTINCT i.driverId) >= 2
)
SELECT s.driver_name, s.driver_ids, count(m.raceId) AS shared_races
FROM shared s LEFT JOIN met m USING (driver_name)
GROUP BY s.driver_name, s.driver_ids
