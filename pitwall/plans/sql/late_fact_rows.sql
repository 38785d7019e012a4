-- Fact rows delivered after the first delivery that carried results for their race.
WITH first AS (SELECT raceId, min(file_date) AS first_date FROM results WHERE raceId IS NOT NULL GROUP BY raceId),
facts AS (
    SELECT 'results' AS feed, raceId, file_date FROM results
    UNION ALL SELECT 'pit_stops', raceId, file_date FROM pit_stops
    UNION ALL SELECT 'lap_times', raceId, file_date FROM lap_times
    UNION ALL SELECT 'qualifying', raceId, file_date FROM qualifying
)
SELECT feed, raceId, file_date, count(*) AS rows
FROM facts JOIN first USING (raceId)
WHERE file_date > first_date
GROUP BY feed, raceId, file_date
