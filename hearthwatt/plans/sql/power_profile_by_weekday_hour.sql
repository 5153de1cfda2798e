SELECT home_id, area,
       isodow("timestamp")::INTEGER AS weekday,
       hour("timestamp")::INTEGER AS hour_of_day,
       count(*) AS readings,
       avg(power) AS mean_power,
       list_sort(list(power))[round((count(power) - 1) * 0.05)::BIGINT + 1] AS p05,
       list_sort(list(power))[round((count(power) - 1) * 0.5)::BIGINT + 1] AS p50,
       list_sort(list(power))[round((count(power) - 1) * 0.95)::BIGINT + 1] AS p95
FROM electricity
WHERE home_id IS NOT NULL AND "timestamp" IS NOT NULL AND isfinite(power)
GROUP BY 1, 2, 3, 4
