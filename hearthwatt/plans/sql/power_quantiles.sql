SELECT "timestamp"::DATE AS "timestamp",
       area,
       list_sort(list(power))[round((count(power) - 1) * 0.95)::BIGINT + 1] AS p95,
       list_sort(list(power))[round((count(power) - 1) * 0.5)::BIGINT + 1] AS p50,
       list_sort(list(power))[round((count(power) - 1) * 0.05)::BIGINT + 1] AS p05
FROM electricity
GROUP BY 1, 2
