WITH readings AS (
    SELECT device_id, "timestamp" AS t, max(power) AS power
    FROM electricity
    WHERE device_id IS NOT NULL AND "timestamp" IS NOT NULL AND isfinite(power)
    GROUP BY 1, 2
), marked AS (
    SELECT *, least(lead(t) OVER meter, t + INTERVAL 15 MINUTE) AS e,
           (lag(power) OVER meter > 10 AND t <= lag(t) OVER meter + INTERVAL 15 MINUTE) IS NOT TRUE
               AS starts
    FROM readings
    WINDOW meter AS (PARTITION BY device_id ORDER BY t)
), numbered AS (
    SELECT *, sum(starts::INTEGER) OVER (PARTITION BY device_id ORDER BY t) AS run
    FROM marked
    WHERE power > 10
)
SELECT device_id, min(t) AS started_at, max(e) AS ended_at, count(*) AS readings,
       max(power) AS peak_power, sum(power * (epoch_us(e) - epoch_us(t))) / 3.6e9 AS energy_wh
FROM numbered
GROUP BY device_id, run
