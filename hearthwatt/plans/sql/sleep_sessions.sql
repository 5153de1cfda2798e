WITH asleep AS (
    SELECT USER_ID AS user_id, date_trunc('minute', "TIMESTAMP") AS m, bool_or(RAW_KIND = 5) AS deep
    FROM activity
    WHERE USER_ID IS NOT NULL AND "TIMESTAMP" IS NOT NULL AND RAW_KIND IN (4, 5)
    GROUP BY 1, 2
), steps AS (
    SELECT *, date_diff('minute', lag(m) OVER (PARTITION BY user_id ORDER BY m), m) AS step
    FROM asleep
), numbered AS (
    SELECT *, count(*) FILTER (step > 30) OVER (PARTITION BY user_id ORDER BY m) AS night FROM steps
)
SELECT user_id, min(m) AS started_at, max(m) + INTERVAL 1 MINUTE AS ended_at,
       count(*) AS asleep_minutes,
       count(*) FILTER (deep) AS deep_minutes,
       count(*) FILTER (step BETWEEN 2 AND 30) AS interruptions
FROM numbered
GROUP BY user_id, night
HAVING count(*) >= 60
