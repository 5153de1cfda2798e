WITH movement AS (
    SELECT HOME_ID AS home_id, date_trunc('minute', "TIMESTAMP") AS m, avg(RAW_INTENSITY) AS x
    FROM activity WHERE RAW_INTENSITY >= 0 GROUP BY 1, 2
), rooms AS (
    SELECT home_id, area, date_trunc('minute', "timestamp") AS m, avg(power) AS y
    FROM electricity WHERE isfinite(power) GROUP BY 1, 2, 3
), pairs AS (
    SELECT home_id, area, round(x, 6) AS x, round(y, 6) AS y
    FROM rooms JOIN movement USING (home_id, m)
), ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY home_id, area ORDER BY x)
               + (count(*) OVER (PARTITION BY home_id, area, x) - 1) / 2 AS rx,
           rank() OVER (PARTITION BY home_id, area ORDER BY y)
               + (count(*) OVER (PARTITION BY home_id, area, y) - 1) / 2 AS ry
    FROM pairs
)
SELECT home_id, area, count(*) AS minutes,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(rx, ry) END AS spearman
FROM ranked
GROUP BY 1, 2
HAVING count(*) >= 30
