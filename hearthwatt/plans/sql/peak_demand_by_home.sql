WITH meters AS (
    SELECT home_id, time_bucket(INTERVAL 15 MINUTE, "timestamp") AS q, device_id, avg(power) AS w
    FROM electricity
    WHERE home_id IS NOT NULL AND device_id IS NOT NULL
      AND "timestamp" IS NOT NULL AND isfinite(power)
    GROUP BY 1, 2, 3
), homes AS (
    SELECT home_id, q, sum(w) AS total, first(device_id ORDER BY round(w, 6) DESC, device_id) AS top
    FROM meters
    GROUP BY 1, 2
)
SELECT home_id, q::DATE AS "day",
       first(q ORDER BY round(total, 6) DESC, q) AS peak_start,
       first(total ORDER BY round(total, 6) DESC, q) AS peak_power,
       first(top ORDER BY round(total, 6) DESC, q) AS top_device_id,
       count(*)::INTEGER AS quarters,
       avg(total) AS mean_power
FROM homes
GROUP BY 1, 2
