WITH labels AS (
    SELECT device_id, "timestamp" AS t, max(load_kind) AS load_kind
    FROM zigbee_devices
    WHERE device_id IS NOT NULL AND "timestamp" IS NOT NULL
    GROUP BY 1, 2
), valid AS (
    SELECT device_id, "timestamp" AS t, power
    FROM electricity WHERE "timestamp" IS NOT NULL AND isfinite(power)
)
SELECT v.t::DATE AS "day", load_kind,
       count(*) AS readings,
       count(DISTINCT v.device_id) AS meters,
       avg(power) AS mean_power,
       list_sort(list(power))[round((count(power) - 1) * 0.5)::BIGINT + 1] AS p50,
       list_sort(list(power))[round((count(power) - 1) * 0.95)::BIGINT + 1] AS p95
FROM valid v ASOF LEFT JOIN labels l ON v.device_id = l.device_id AND v.t >= l.t
GROUP BY 1, 2
