WITH days AS (
    SELECT home_id, area, "timestamp"::DATE AS "day", avg(power) AS mean_power
    FROM electricity
    WHERE home_id IS NOT NULL AND "timestamp" IS NOT NULL AND isfinite(power)
    GROUP BY 1, 2, 3
), history AS (
    SELECT d.home_id, d.area, d."day", d.mean_power,
           count(h.mean_power) AS n, list_sort(list(h.mean_power)) AS earlier
    FROM days d
    LEFT JOIN days h ON h.home_id = d.home_id AND h.area IS NOT DISTINCT FROM d.area
                    AND h."day" BETWEEN d."day" - 14 AND d."day" - 1
    GROUP BY 1, 2, 3, 4
), usual AS (
    SELECT *, CASE WHEN n >= 3 THEN earlier[n // 2 + 1] END AS usual_power FROM history
), deviations AS (
    SELECT *, mean_power - usual_power AS own,
           list_sort([abs(x - usual_power) FOR x IN earlier])[n // 2 + 1] AS typical
    FROM usual
)
SELECT home_id, area, "day", mean_power, n::INTEGER AS history_days, usual_power,
       CASE WHEN typical < 1e-9 THEN 0 ELSE typical END AS spread,
       CASE WHEN abs(own) < 1e-9 THEN 0 ELSE own END / nullif(spread, 0) AS score
FROM deviations
