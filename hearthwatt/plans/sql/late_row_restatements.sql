WITH marked AS (
    SELECT "timestamp"::DATE AS "day", area, power,
           CASE WHEN received_at::DATE > "timestamp"::DATE THEN NULL ELSE power END AS on_time
    FROM electricity
    WHERE "timestamp" IS NOT NULL AND isfinite(power)
)
SELECT "day", area,
       count(on_time) AS on_time_rows,
       count(*) - count(on_time) AS late_rows,
       avg(on_time) AS mean_before,
       avg(power) AS mean_after,
       list_sort(list(on_time))[round((count(on_time) - 1) * 0.95)::BIGINT + 1] AS p95_before,
       list_sort(list(power))[round((count(power) - 1) * 0.95)::BIGINT + 1] AS p95_after
FROM marked
GROUP BY 1, 2
HAVING late_rows > 0
