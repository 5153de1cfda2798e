WITH readings AS (
    SELECT device_id, "timestamp" AS t, max(power) AS power
    FROM electricity
    WHERE device_id IS NOT NULL AND "timestamp" IS NOT NULL AND isfinite(power)
    GROUP BY 1, 2
), candidates AS (
    SELECT device_id, date_trunc('minute', t) AS m, avg(power) AS mean, arg_max(power, t) AS latest,
           count(*) AS n, unnest(range(16)) AS age
    FROM readings
    GROUP BY 1, 2
)
SELECT device_id, m + to_minutes(age) AS "minute",
       CASE WHEN age = 0 THEN mean ELSE latest END AS power,
       CASE WHEN age = 0 THEN n ELSE 0 END AS readings,
       age::INTEGER AS age_minutes
FROM candidates
QUALIFY age = min(age) OVER (PARTITION BY device_id, m + to_minutes(age))
