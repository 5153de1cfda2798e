WITH known AS (
    SELECT home_id, area, "timestamp" AS t, max(temperature) AS temperature
    FROM temperature_and_humidity
    WHERE home_id IS NOT NULL AND area IS NOT NULL AND "timestamp" IS NOT NULL
      AND temperature BETWEEN -50 AND 100
    GROUP BY 1, 2, 3
), valid AS (
    SELECT home_id, area, "timestamp" AS t, power
    FROM electricity
    WHERE home_id IS NOT NULL AND area IS NOT NULL AND "timestamp" IS NOT NULL AND isfinite(power)
)
SELECT v.home_id, v.area,
       CASE WHEN v.t <= k.t + INTERVAL 60 MINUTE THEN floor(temperature)::INTEGER END AS degrees,
       count(*) AS readings, avg(power) AS mean_power, max(power) AS max_power
FROM valid v ASOF LEFT JOIN known k ON v.home_id = k.home_id AND v.area = k.area AND v.t >= k.t
GROUP BY 1, 2, 3
