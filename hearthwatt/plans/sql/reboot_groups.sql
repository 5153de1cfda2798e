WITH RECURSIVE reports AS (
    SELECT home_id, device_id, "timestamp" AS t, max(uptime_s) AS up
    FROM iot_device_uptime
    WHERE home_id IS NOT NULL AND device_id IS NOT NULL AND "timestamp" >= '2020-01-01'
      AND uptime_s BETWEEN 0 AND 1000000000
    GROUP BY 1, 2, 3
), boots AS (
    SELECT home_id, device_id, epoch_us(t) - up * 1000000 AS booted
    FROM reports
    QUALIFY up < lag(up) OVER (PARTITION BY home_id, device_id ORDER BY t)
), links AS (
    SELECT home_id, x.device_id AS a, y.device_id AS b
    FROM boots x JOIN boots y USING (home_id)
    WHERE x.device_id <> y.device_id AND abs(x.booted - y.booted) <= 60000000
    GROUP BY 1, 2, 3
    HAVING count(*) >= 2
), reached(home_id, device_id, other) AS (
    SELECT home_id, device_id, device_id FROM reports
    UNION
    SELECT r.home_id, r.device_id, l.b
    FROM reached r JOIN links l ON l.home_id = r.home_id AND l.a = r.other
)
SELECT home_id, device_id, min(other) AS group_id, count(*) AS group_size
FROM reached
GROUP BY 1, 2
