-- Races of the latest delivery without a usable start time.
SELECT DISTINCT raceId, year, date, time
FROM races
WHERE file_date = (SELECT max(file_date) FROM races)
  AND (date IS NULL OR time IS NULL OR NOT regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'))
