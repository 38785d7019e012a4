-- Rows and distinct races per feed and delivery.
SELECT 'circuits' AS feed, file_date, count(*) AS rows, NULL::BIGINT AS distinct_races FROM circuits GROUP BY file_date
UNION ALL SELECT 'races', file_date, count(*), count(DISTINCT raceId) FROM races GROUP BY file_date
UNION ALL SELECT 'constructors', file_date, count(*), NULL::BIGINT FROM constructors GROUP BY file_date
UNION ALL SELECT 'drivers', file_date, count(*), NULL::BIGINT FROM drivers GROUP BY file_date
UNION ALL SELECT 'results', file_date, count(*), count(DISTINCT raceId) FROM results GROUP BY file_date
UNION ALL SELECT 'pit_stops', file_date, count(*), count(DISTINCT raceId) FROM pit_stops GROUP BY file_date
UNION ALL SELECT 'lap_times', file_date, count(*), count(DISTINCT raceId) FROM lap_times GROUP BY file_date
UNION ALL SELECT 'qualifying', file_date, count(*), count(DISTINCT raceId) FROM qualifying GROUP BY file_date
