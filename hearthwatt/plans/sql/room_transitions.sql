WITH triggers AS (
    SELECT DISTINCT home_id, area, "timestamp" AS t
    FROM motion_sensor
    WHERE home_id IS NOT NULL AND area IS NOT NULL AND "timestamp" IS NOT NULL AND occupancy
), steps AS (
    SELECT home_id, lag(area) OVER home AS from_area, area AS to_area,
           (epoch_us(t) - epoch_us(lag(t) OVER home)) / 1e6 AS gap_s
    FROM triggers
    WINDOW home AS (PARTITION BY home_id ORDER BY t, area)
)
SELECT home_id, from_area, to_area, count(*) AS moves, avg(gap_s) AS mean_gap_s,
       count(*) / sum(count(*)) OVER (PARTITION BY home_id, from_area) AS share
FROM steps
WHERE from_area <> to_area AND gap_s <= 600
GROUP BY 1, 2, 3
