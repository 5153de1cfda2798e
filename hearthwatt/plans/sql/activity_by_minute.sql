SELECT date_trunc('minute', "TIMESTAMP") AS "minute", avg(RAW_INTENSITY) AS avg_raw_intensity
FROM activity
GROUP BY 1
