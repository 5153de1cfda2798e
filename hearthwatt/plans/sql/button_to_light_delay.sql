WITH presses AS (
    SELECT DISTINCT home_id, area, device_id, "timestamp" AS t
    FROM buttons
    WHERE home_id IS NOT NULL AND area IS NOT NULL AND "timestamp" IS NOT NULL
      AND device_id IS NOT NULL AND gesture IN ('single', 'double', 'hold')
), answers AS (
    SELECT p.device_id, (epoch_us(min(b."timestamp")) - epoch_us(t)) / 1e3 AS ms
    FROM presses p
    LEFT JOIN smart_bulbs b ON b.home_id = p.home_id AND b.area = p.area
                           AND b."timestamp" BETWEEN t AND t + INTERVAL 5 SECOND
    GROUP BY p.home_id, p.area, p.device_id, t
)
SELECT device_id, count(*) AS presses, count(ms) AS answered,
       list_sort(list(ms))[round((count(ms) - 1) * 0.5)::BIGINT + 1] AS p50_ms,
       list_sort(list(ms))[round((count(ms) - 1) * 0.95)::BIGINT + 1] AS p95_ms
FROM answers
GROUP BY 1
