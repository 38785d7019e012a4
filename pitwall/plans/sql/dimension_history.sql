-- Every version of each dimension row with its period of validity.
WITH rows AS (
    SELECT DISTINCT 'circuits' AS feed, circuitId AS id, file_date, name, to_json(row(circuitRef, name, location, country, lat, lng, alt, url))::VARCHAR AS held FROM circuits
    UNION ALL SELECT DISTINCT 'constructors', constructorId, file_date, name, to_json(row(constructorRef, name, nationality, url))::VARCHAR FROM constructors
    UNION ALL SELECT DISTINCT 'races', raceId, file_date, name, to_json(row(year, round, circuitId, name, date, time, url))::VARCHAR FROM races
    UNION ALL SELECT DISTINCT 'drivers', driverId, file_date, name.forename || ' ' || name.surname,
        to_json(row(driverRef, number, code, name.forename, name.surname, dob, nationality, url))::VARCHAR FROM drivers
), dates AS (
    SELECT feed, file_date, row_number() OVER (PARTITION BY feed ORDER BY file_date) AS seq FROM (SELECT DISTINCT feed, file_date FROM rows)
), good AS (
    SELECT * FROM rows JOIN dates USING (feed, file_date) WHERE id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY feed, id, file_date) = 1
), runs AS (
    -- consecutive deliveries with the same values have the same difference of their numbers
    SELECT *, seq - row_number() OVER (PARTITION BY feed, id, held ORDER BY seq) AS run FROM good
), found AS (
    SELECT feed, id, held, run, min(file_date) AS valid_from, max(seq) AS last, any_value(name) AS name FROM runs GROUP BY ALL
)
SELECT f.feed, f.id, f.valid_from, d.file_date AS valid_to, f.name FROM found f LEFT JOIN dates d ON d.feed = f.feed AND d.seq = f.last + 1
