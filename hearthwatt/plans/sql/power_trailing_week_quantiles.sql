WITH valid AS (
    SELECT "timestamp"::DATE AS d, area, power
    FROM electricity WHERE "timestamp" IS NOT NULL AND isfinite(power)
)
SELECT w.d AS "day", w.area,
       count(*) AS readings,
       count(DISTINCT v.d)::INTEGER AS days_with_data,
       list_sort(list(power))[round((count(power) - 1) * 0.05)::BIGINT + 1] AS p05,
       list_sort(list(power))[round((count(power) - 1) * 0.5)::BIGINT + 1] AS p50,
       list_sort(list(power))[round((count(power) - 1) * 0.95)::BIGINT + 1] AS p95
FROM (SELECT DISTINCT d, area FROM valid) w
JOIN valid v ON v.area IS NOT DISTINCT FROM w.area AND v.d BETWEEN w.d - 6 AND w.d
GROUP BY 1, 2
