WITH days AS (
    SELECT device_id, "timestamp"::DATE AS d, avg(power) AS mean
    FROM electricity
    WHERE device_id IS NOT NULL AND isfinite(power) AND "timestamp" >= '2020-01-01'
    GROUP BY 1, 2
), sides AS (
    SELECT device_id, cut.d AS shift_day, v.d >= cut.d AS is_after, v.mean,
           avg(v.mean) OVER (PARTITION BY device_id, cut.d, v.d >= cut.d) AS level
    FROM days cut JOIN days v USING (device_id)
), splits AS (
    SELECT device_id, count(*)::INTEGER AS "days", shift_day,
           avg(mean) FILTER (NOT is_after) AS mean_before,
           avg(mean) FILTER (is_after) AS mean_after,
           round(sum(pow(mean - level, 2)), 6) AS misfit
    FROM sides
    GROUP BY device_id, shift_day
    HAVING count(*) FILTER (is_after) >= 2 AND count(*) FILTER (NOT is_after) >= 2
)
SELECT * EXCLUDE (misfit)
FROM splits
QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY misfit, shift_day) = 1
