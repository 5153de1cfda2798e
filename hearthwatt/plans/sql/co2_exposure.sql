WITH readings AS (
    SELECT device_id, "timestamp" AS t, max(co2) AS co2
    FROM air_quality
    WHERE device_id IS NOT NULL AND "timestamp" IS NOT NULL AND co2 IS NOT NULL
    GROUP BY 1, 2
), means AS (
    SELECT *, CASE WHEN count(*) OVER recent >= 16
                   THEN sum(co2) OVER recent / count(*) OVER recent END AS mean
    FROM readings
    WINDOW recent AS (
        PARTITION BY device_id ORDER BY t
        RANGE BETWEEN INTERVAL 8 HOUR - INTERVAL 1 MICROSECOND PRECEDING AND CURRENT ROW
    )
)
SELECT device_id, t::DATE AS "day",
       count(*) AS readings,
       count(*) FILTER (co2 > 1000) AS high_readings,
       max(mean) AS worst_mean,
       first(t ORDER BY mean DESC, t) FILTER (mean IS NOT NULL) AS worst_at
FROM means
GROUP BY 1, 2
