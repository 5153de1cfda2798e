WITH hourly AS (
    SELECT home_id, area, date_trunc('hour', "timestamp") AS h, round(avg(power), 6) AS mean
    FROM electricity WHERE isfinite(power) GROUP BY 1, 2, 3
), pairs AS (
    SELECT home_id, a.area AS area_a, b.area AS area_b, a.mean AS x, b.mean AS y
    FROM hourly a JOIN hourly b USING (home_id, h)
    WHERE a.area < b.area
)
SELECT home_id, area_a, area_b, count(*) AS hours,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson
FROM pairs
GROUP BY 1, 2, 3
HAVING count(*) >= 24
