WITH valid AS (
    SELECT "timestamp" AS t, area, power
    FROM electricity WHERE "timestamp" IS NOT NULL AND isfinite(power)
), periods(period, period_start, area, power) AS (
    SELECT 'week', date_trunc('week', t)::DATE, area, power FROM valid
    UNION ALL SELECT 'month', date_trunc('month', t)::DATE, area, power FROM valid
    UNION ALL SELECT 'all', NULL, area, power FROM valid
)
SELECT period, period_start, grouping(area) = 1 AS all_areas, area,
       count(*) AS readings,
       min(power) AS "min", avg(power) AS "mean", max(power) AS "max",
       list_sort(list(power))[round((count(power) - 1) * 0.95)::BIGINT + 1] AS p95,
       list_sort(list(power))[round((count(power) - 1) * 0.5)::BIGINT + 1] AS p50,
       list_sort(list(power))[round((count(power) - 1) * 0.05)::BIGINT + 1] AS p05
FROM periods
GROUP BY GROUPING SETS ((period, period_start, area), (period, period_start))
