WITH RECURSIVE readings AS (
    SELECT device_id, "timestamp" AS t, max(power) AS power
    FROM electricity
    WHERE device_id IS NOT NULL AND "timestamp" IS NOT NULL AND isfinite(power)
    GROUP BY 1, 2
), numbered AS MATERIALIZED (
    SELECT *, row_number() OVER meter AS n,
           pow(0.5, (epoch_us(t) - epoch_us(lag(t) OVER meter)) / 1.8e9) AS w
    FROM readings
    WINDOW meter AS (PARTITION BY device_id ORDER BY t)
), walk(device_id, n, t, power, s) AS (
    SELECT device_id, n, t, power, power FROM numbered WHERE n = 1
    UNION ALL
    SELECT r.device_id, r.n, r.t, r.power, r.w * walk.s + (1 - r.w) * r.power
    FROM walk JOIN numbered r ON r.device_id = walk.device_id AND r.n = walk.n + 1
)
SELECT device_id, t AS "timestamp", power,
       CASE WHEN abs(s) < 1e-9 THEN 0 ELSE s END AS smoothed_power
FROM walk
