WITH kept AS (
    SELECT *, CASE WHEN HEART_RATE BETWEEN 1 AND 254 THEN HEART_RATE END AS pulse
    FROM activity
    WHERE USER_ID IS NOT NULL AND "TIMESTAMP" IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY USER_ID, "TIMESTAMP"
        ORDER BY SYNCED_AT DESC NULLS LAST, STEPS DESC NULLS LAST, RAW_INTENSITY DESC NULLS LAST,
                 HEART_RATE DESC NULLS LAST, RAW_KIND DESC NULLS LAST
    ) = 1
)
SELECT USER_ID AS user_id, "TIMESTAMP"::DATE AS "day",
       count(*) AS samples,
       count(*) FILTER (RAW_KIND IN (4, 5)) AS sleep_samples,
       coalesce(sum(STEPS) FILTER (STEPS >= 0), 0)::BIGINT AS steps,
       avg(RAW_INTENSITY) FILTER (RAW_INTENSITY >= 0) AS mean_intensity,
       list_sort(list(pulse))[round((count(pulse) - 1) * 0.05)::BIGINT + 1] AS resting_heart_rate
FROM kept
GROUP BY 1, 2
