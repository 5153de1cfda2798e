WITH p AS (
    SELECT DISTINCT home_id, date_trunc('minute', "timestamp") AS m, true AS drawn
    FROM electricity WHERE isfinite(power)
), a AS (
    SELECT DISTINCT HOME_ID AS home_id, date_trunc('minute', "TIMESTAMP") AS m, true AS moved
    FROM activity WHERE RAW_INTENSITY >= 0
)
SELECT home_id, m::DATE AS "day",
       count(*) FILTER (drawn AND moved) AS both_minutes,
       count(*) FILTER (moved IS NULL) AS power_only_minutes,
       count(*) FILTER (drawn IS NULL) AS activity_only_minutes,
       1440 - count(*) AS empty_minutes
FROM p FULL JOIN a USING (home_id, m)
WHERE home_id IS NOT NULL AND m IS NOT NULL
GROUP BY 1, 2
