WITH asleep AS (
    SELECT DISTINCT HOME_ID AS home_id, USER_ID AS user_id, date_trunc('minute', "TIMESTAMP") AS m
    FROM activity
    WHERE HOME_ID IS NOT NULL AND USER_ID IS NOT NULL AND "TIMESTAMP" IS NOT NULL
      AND RAW_KIND IN (4, 5)
), steps AS (
    SELECT *, date_diff('minute', lag(m) OVER (PARTITION BY home_id, user_id ORDER BY m), m) AS step
    FROM asleep
), numbered AS (
    SELECT *, count(*) FILTER (step > 30) OVER (PARTITION BY home_id, user_id ORDER BY m) AS night
    FROM steps
), nights AS (
    SELECT home_id, user_id, min(m) AS started_at, max(m) + INTERVAL 1 MINUTE AS ended_at
    FROM numbered
    GROUP BY home_id, user_id, night
    HAVING count(*) >= 60
), drawn AS (
    SELECT n.*, area, power,
           round(avg(power) OVER (PARTITION BY n.home_id, user_id, started_at, area), 6) AS of_area
    FROM nights n
    LEFT JOIN electricity e ON e.home_id = n.home_id AND isfinite(power)
                           AND e."timestamp" >= started_at AND e."timestamp" < ended_at
)
SELECT home_id, user_id, started_at, ended_at,
       count(power) AS readings, avg(power) AS mean_power, max(power) AS max_power,
       first(area ORDER BY of_area DESC, area) FILTER (area IS NOT NULL) AS top_area
FROM drawn
GROUP BY 1, 2, 3, 4
