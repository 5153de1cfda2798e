WITH readings AS (
    SELECT device_id, "timestamp" AS t, max(power) AS power
    FROM electricity
    WHERE device_id IS NOT NULL AND "timestamp" IS NOT NULL AND isfinite(power)
    GROUP BY 1, 2
), held AS (
    SELECT *, least(lead(t) OVER (PARTITION BY device_id ORDER BY t), t + INTERVAL 15 MINUTE) AS e,
           t::DATE + INTERVAL 1 DAY AS midnight
    FROM readings
), pieces(device_id, "day", power, micros) AS (
    SELECT device_id, t::DATE, power, epoch_us(least(e, midnight)) - epoch_us(t) FROM held
    UNION ALL
    SELECT device_id, e::DATE, power, epoch_us(e) - epoch_us(midnight) FROM held WHERE e > midnight
)
SELECT device_id, "day",
       sum(micros) / 1e6 AS covered_s,
       sum(greatest(power, 0) * micros) / 3.6e12 AS consumed_kwh,
       sum(greatest(0 - power, 0) * micros) / 3.6e12 AS produced_kwh,
       sum(power * micros) / sum(micros) AS mean_power
FROM pieces
GROUP BY 1, 2
