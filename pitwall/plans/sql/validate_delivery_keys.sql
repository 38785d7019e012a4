-- Rows, NULL keys, repeated keys and identical repeats of every feed in the latest delivery.
WITH latest AS (SELECT max(file_date) AS d FROM (SELECT file_date FROM circuits UNION ALL SELECT file_date FROM races UNION ALL SELECT file_date FROM constructors UNION ALL SELECT file_date FROM drivers UNION ALL SELECT file_date FROM results UNION ALL SELECT file_date FROM pit_stops UNION ALL SELECT file_date FROM lap_times UNION ALL SELECT file_date FROM qualifying))
SELECT 'circuits' AS feed,
       (SELECT count(*) FROM circuits WHERE file_date = (SELECT d FROM latest)) AS rows,
       (SELECT count(*) FROM circuits WHERE file_date = (SELECT d FROM latest) AND (circuitId IS NULL)) AS null_keys,
       (SELECT count(*) FROM (SELECT circuitId FROM circuits WHERE file_date = (SELECT d FROM latest) AND circuitId IS NOT NULL
                              GROUP BY circuitId HAVING count(*) > 1)) AS repeated_keys,
       (SELECT count(*) FROM circuits WHERE file_date = (SELECT d FROM latest))
         - (SELECT count(*) FROM (SELECT DISTINCT * FROM circuits WHERE file_date = (SELECT d FROM latest))) AS identical_repeats
UNION ALL
SELECT 'races' AS feed,
       (SELECT count(*) FROM races WHERE file_date = (SELECT d FROM latest)) AS rows,
       (SELECT count(*) FROM races WHERE file_date = (SELECT d FROM latest) AND (raceId IS NULL)) AS null_keys,
       (SELECT count(*) FROM (SELECT raceId FROM races WHERE file_date = (SELECT d FROM latest) AND raceId IS NOT NULL
                              GROUP BY raceId HAVING count(*) > 1)) AS repeated_keys,
       (SELECT count(*) FROM races WHERE file_date = (SELECT d FROM latest))
         - (SELECT count(*) FROM (SELECT DISTINCT * FROM races WHERE file_date = (SELECT d FROM latest))) AS identical_repeats
UNION ALL
SELECT 'constructors' AS feed,
       (SELECT count(*) FROM constructors WHERE file_date = (SELECT d FROM latest)) AS rows,
       (SELECT count(*) FROM constructors WHERE file_date = (SELECT d FROM latest) AND (constructorId IS NULL)) AS null_keys,
       (SELECT count(*) FROM (SELECT constructorId FROM constructors WHERE file_date = (SELECT d FROM latest) AND constructorId IS NOT NULL
                              GROUP BY constructorId HAVING count(*) > 1)) AS repeated_keys,
       (SELECT count(*) FROM constructors WHERE file_date = (SELECT d FROM latest))
         - (SELECT count(*) FROM (SELECT DISTINCT * FROM constructors WHERE file_date = (SELECT d FROM latest))) AS identical_repeats
UNION ALL
SELECT 'drivers' AS feed,
       (SELECT count(*) FROM drivers WHERE file_date = (SELECT d FROM latest)) AS rows,
       (SELECT count(*) FROM drivers WHERE file_date = (SELECT d FROM latest) AND (driverId IS NULL)) AS null_keys,
       (SELECT count(*) FROM (SELECT driverId FROM drivers WHERE file_date = (SELECT d FROM latest) AND driverId IS NOT NULL
                              GROUP BY driverId HAVING count(*) > 1)) AS repeated_keys,
       (SELECT count(*) FROM drivers WHERE file_date = (SELECT d FROM latest))
         - (SELECT count(*) FROM (SELECT DISTINCT * FROM drivers WHERE file_date = (SELECT d FROM latest))) AS identical_repeats
UNION ALL
SELECT 'results' AS feed,
       (SELECT count(*) FROM results WHERE file_date = (SELECT d FROM latest)) AS rows,
       (SELECT count(*) FROM results WHERE file_date = (SELECT d FROM latest) AND (resultId IS NULL OR raceId IS NULL)) AS null_keys,
       (SELECT count(*) FROM (SELECT resultId, raceId FROM results WHERE file_date = (SELECT d FROM latest) AND resultId IS NOT NULL AND raceId IS NOT NULL
                              GROUP BY resultId, raceId HAVING count(*) > 1)) AS repeated_keys,
       (SELECT count(*) FROM results WHERE file_date = (SELECT d FROM latest))
         - (SELECT count(*) FROM (SELECT DISTINCT * FROM results WHERE file_date = (SELECT d FROM latest))) AS identical_repeats
UNION ALL
SELECT 'pit_stops' AS feed,
       (SELECT count(*) FROM pit_stops WHERE file_date = (SELECT d FROM latest)) AS rows,
       (SELECT count(*) FROM pit_stops WHERE file_date = (SELECT d FROM latest) AND (raceId IS NULL OR driverId IS NULL OR stop IS NULL)) AS null_keys,
       (SELECT count(*) FROM (SELECT raceId, driverId, stop FROM pit_stops WHERE file_date = (SELECT d FROM latest) AND raceId IS NOT NULL AND driverId IS NOT NULL AND stop IS NOT NULL
                              GROUP BY raceId, driverId, stop HAVING count(*) > 1)) AS repeated_keys,
       (SELECT count(*) FROM pit_stops WHERE file_date = (SELECT d FROM latest))
         - (SELECT count(*) FROM (SELECT DISTINCT * FROM pit_stops WHERE file_date = (SELECT d FROM latest))) AS identical_repeats
UNION ALL
SELECT 'lap_times' AS feed,
       (SELECT count(*) FROM lap_times WHERE file_date = (SELECT d FROM latest)) AS rows,
       (SELECT count(*) FROM lap_times WHERE file_date = (SELECT d FROM latest) AND (raceId IS NULL OR driverId IS NULL OR lap IS NULL)) AS null_keys,
       (SELECT count(*) FROM (SELECT raceId, driverId, lap FROM lap_times WHERE file_date = (SELECT d FROM latest) AND raceId IS NOT NULL AND driverId IS NOT NULL AND lap IS NOT NULL
                              GROUP BY raceId, driverId, lap HAVING count(*) > 1)) AS repeated_keys,
       (SELECT count(*) FROM lap_times WHERE file_date = (SELECT d FROM latest))
         - (SELECT count(*) FROM (SELECT DISTINCT * FROM lap_times WHERE file_date = (SELECT d FROM latest))) AS identical_repeats
UNION ALL
SELECT 'qualifying' AS feed,
       (SELECT count(*) FROM qualifying WHERE file_date = (SELECT d FROM latest)) AS rows,
       (SELECT count(*) FROM qualifying WHERE file_date = (SELECT d FROM latest) AND (qualifyId IS NULL OR raceId IS NULL)) AS null_keys,
       (SELECT count(*) FROM (SELECT qualifyId, raceId FROM qualifying WHERE file_date = (SELECT d FROM latest) AND qualifyId IS NOT NULL AND raceId IS NOT NULL
                              GROUP BY qualifyId, raceId HAVING count(*) > 1)) AS repeated_keys,
       (SELECT count(*) FROM qualifying WHERE file_date = (SELECT d FROM latest))
         - (SELECT count(*) FROM (SELECT DISTINCT * FROM qualifying WHERE file_date = (SELECT d FROM latest))) AS identical_repeats
