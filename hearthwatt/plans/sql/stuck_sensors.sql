WITH readings AS (
    SELECT device_id, "timestamp" AS t, max(temperature) AS temperature
    FROM temperature_and_humidity
    WHERE device_id IS NOT NULL AND "timestamp" IS NOT NULL AND isfinite(temperature)
    GROUP BY 1, 2
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY t)
              - row_number() OVER (PARTITION BY device_id, temperature ORDER BY t) AS run
    FROM readings
)
SELECT device_id, min(t) AS started_at, max(t) AS ended_at, temperature, count(*) AS readings
FROM numbered
GROUP BY device_id, temperature, run
HAVING count(*) >= 10 AND max(t) >= min(t) + INTERVAL 6 HOUR
