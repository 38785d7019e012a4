-- Race-and-driver pairs repeated within a results delivery, and the surviving row.
SELECT file_date, raceId, driverId, count(*) AS rows, min(resultId) AS kept_result_id,
       list_sort(list(resultId))[2:] AS dropped_result_ids
FROM results
GROUP BY file_date, raceId, driverId
HAVING count(*) > 1
