WITH readings AS (
    SELECT device_id, "timestamp" AS t, max(co2) AS co2
    FROM air_quality
    WHERE device_id IS NOT NULL AND "timestamp" >= '2020-01-01' AND co2 IS NOT NULL
    GROUP BY 1, 2
), steps AS (
    SELECT *, lag(t) OVER sensor AS t0, lag(co2) OVER sensor AS co2_0,
           coalesce(t <= t0 + INTERVAL 30 MINUTE AND co2 < co2_0 AND co2 >= 470, false) AS falls
    FROM readings
    WINDOW sensor AS (PARTITION BY device_id ORDER BY t)
), numbered AS (
    SELECT *, count(*) FILTER (NOT falls) OVER (PARTITION BY device_id ORDER BY t) AS fall
    FROM steps
)
SELECT device_id, min(t0) AS started_at, max(t) AS ended_at, count(*) AS steps,
       max(co2_0) AS from_ppm, min(co2) AS to_ppm,
       ln((from_ppm - 420) / (to_ppm - 420))
           / ((epoch_us(ended_at) - epoch_us(started_at)) / 3.6e9) AS air_changes_per_hour
FROM numbered
WHERE falls
GROUP BY device_id, fall
HAVING count(*) >= 3 AND from_ppm - to_ppm >= 100
