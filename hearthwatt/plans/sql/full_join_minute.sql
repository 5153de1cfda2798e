WITH p AS (
    SELECT date_trunc('minute', "timestamp") AS "minute", avg(power) AS avg_power
    FROM electricity GROUP BY 1
), a AS (
    SELECT date_trunc('minute', "TIMESTAMP") AS "minute", avg(RAW_INTENSITY) AS avg_raw_intensity
    FROM activity GROUP BY 1
)
SELECT "minute", avg_power, avg_raw_intensity
FROM p FULL JOIN a USING ("minute")
