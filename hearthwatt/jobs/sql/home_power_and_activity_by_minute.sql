WITH p AS (
    SELECT home_id, date_trunc('minute', "timestamp") AS "minute", avg(power) AS mean, count(*) AS n
    FROM electricity GROUP BY 1, 2
), a AS (
    SELECT HOME_ID AS home_id, date_trunc('minute', "TIMESTAMP") AS "minute",
           avg(RAW_INTENSITY) AS mean, count(*) AS n
    FROM activity GROUP BY 1, 2
)
SELECT home_id, "minute", p.mean AS avg_power, a.mean AS avg_raw_intensity,
       coalesce(p.n, 0) AS power_rows, coalesce(a.n, 0) AS activity_rows
FROM p FULL JOIN a USING (home_id, "minute")
WHERE home_id IS NOT NULL AND "minute" IS NOT NULL
