WITH movement AS (
    SELECT HOME_ID AS home_id, date_trunc('minute', "TIMESTAMP") AS m, avg(RAW_INTENSITY) AS x
    FROM activity WHERE RAW_INTENSITY >= 0 GROUP BY 1, 2
), homes AS (
    SELECT home_id, date_trunc('minute', "timestamp") AS m, round(avg(power), 6) AS y
    FROM electricity WHERE isfinite(power) GROUP BY 1, 2
), shifted AS (
    SELECT home_id, m, round(x, 6) AS x, unnest(range(-30, 31)) AS shift FROM movement
)
SELECT s.home_id, shift::INTEGER AS lag_minutes, count(*) AS minutes,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson
FROM shifted s JOIN homes h ON h.home_id = s.home_id AND h.m = s.m + to_minutes(shift)
GROUP BY 1, 2
HAVING count(*) >= 30
