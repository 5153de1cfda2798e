WITH movement AS (
    SELECT HOME_ID AS home_id, date_trunc('minute', "TIMESTAMP") AS m, avg(RAW_INTENSITY) AS x
    FROM activity WHERE RAW_INTENSITY >= 0 GROUP BY 1, 2
)
SELECT area, (floor(x / 20) * 20)::INTEGER AS activity_level,
       count(*) AS readings,
       avg(power) AS mean_power,
       list_sort(list(power))[round((count(power) - 1) * 0.5)::BIGINT + 1] AS p50,
       list_sort(list(power))[round((count(power) - 1) * 0.95)::BIGINT + 1] AS p95
FROM electricity e
LEFT JOIN movement ON movement.home_id = e.home_id AND m = date_trunc('minute', e."timestamp")
WHERE isfinite(power)
GROUP BY 1, 2
