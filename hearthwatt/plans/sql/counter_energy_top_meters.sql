WITH totals AS (
    SELECT home_id, device_id, "timestamp" AS t, max(energy) AS total,
           lag(max(energy)) OVER (PARTITION BY home_id, device_id ORDER BY "timestamp") AS earlier
    FROM electricity
    WHERE home_id IS NOT NULL AND device_id IS NOT NULL AND "timestamp" >= '2020-01-01'
      AND isfinite(energy) AND energy >= 0
    GROUP BY 1, 2, 3
), monthly AS (
    SELECT home_id, date_trunc('month', t)::DATE AS month_start, device_id,
           round(sum(CASE WHEN earlier IS NULL THEN 0
                          WHEN total < earlier / 2 THEN total
                          ELSE total - earlier END), 6) AS kwh
    FROM totals
    GROUP BY 1, 2, 3
)
SELECT home_id, month_start,
       (row_number() OVER (home_month ORDER BY kwh DESC, device_id))::INTEGER AS place,
       device_id, kwh,
       kwh / nullif(round(sum(kwh) OVER home_month, 6), 0) AS share
FROM monthly
WINDOW home_month AS (PARTITION BY home_id, month_start)
QUALIFY place <= 3
