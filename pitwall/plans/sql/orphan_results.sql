-- Ingested results whose race, driver or team is missing from the latest dimensions.
WITH dedup AS (
    SELECT * FROM results
    QUALIFY row_number() OVER (PARTITION BY file_date, raceId, driverId ORDER BY resultId) = 1
), ingested AS (
    SELECT * FROM dedup
    QUALIFY row_number() OVER (PARTITION BY resultId, raceId ORDER BY file_date DESC) = 1
), r AS (SELECT DISTINCT raceId FROM races WHERE file_date = (SELECT max(file_date) FROM races)),
d AS (SELECT DISTINCT driverId FROM drivers WHERE file_date = (SELECT max(file_date) FROM drivers)),
c AS (SELECT DISTINCT constructorId FROM constructors WHERE file_date = (SELECT max(file_date) FROM constructors)),
flags AS (
    SELECT i.resultId, i.raceId, i.driverId, i.constructorId,
           list_filter([CASE WHEN r.raceId IS NULL THEN 'race' END,
                        CASE WHEN d.driverId IS NULL THEN 'driver' END,
                        CASE WHEN c.constructorId IS NULL THEN 'constructor' END], lambda x: x IS NOT NULL) AS missing
    FROM ingested i
    LEFT JOIN r ON r.raceId = i.raceId
    LEFT JOIN d ON d.driverId = i.driverId
    LEFT JOIN c ON c.constructorId = i.constructorId
)
SELECT * FROM flags WHERE len(missing) > 0
