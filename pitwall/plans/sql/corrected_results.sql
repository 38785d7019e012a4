-- Results resent with changed values, against the latest earlier version.
WITH dedup AS (
    SELECT DISTINCT * FROM results
    QUALIFY row_number() OVER (PARTITION BY file_date, raceId, driverId ORDER BY resultId) = 1
), versions AS (
    SELECT *, lag(file_date) OVER w AS old_file_date,
           lag(COLUMNS(* EXCLUDE (resultId, raceId, file_date))) OVER w AS "old_\0"
    FROM dedup
    WINDOW w AS (PARTITION BY resultId, raceId ORDER BY file_date)
)
SELECT resultId, raceId, file_date, old_file_date, old_position, position AS new_position,
       old_points, points AS new_points
FROM versions
WHERE old_file_date IS NOT NULL
  AND (driverId IS DISTINCT FROM "old_driverId" OR constructorId IS DISTINCT FROM "old_constructorId"
       OR number IS DISTINCT FROM "old_number" OR grid IS DISTINCT FROM "old_grid"
       OR position IS DISTINCT FROM "old_position" OR positionText IS DISTINCT FROM "old_positionText"
       OR positionOrder IS DISTINCT FROM "old_positionOrder" OR points IS DISTINCT FROM "old_points"
       OR laps IS DISTINCT FROM "old_laps" OR time IS DISTINCT FROM "old_time"
       OR milliseconds IS DISTINCT FROM "old_milliseconds" OR fastestLap IS DISTINCT FROM "old_fastestLap"
       OR rank IS DISTINCT FROM "old_rank" OR fastestLapTime IS DISTINCT FROM "old_fastestLapTime"
       OR fastestLapSpeed IS DISTINCT FROM "old_fastestLapSpeed" OR statusId IS DISTINCT FROM "old_statusId")
