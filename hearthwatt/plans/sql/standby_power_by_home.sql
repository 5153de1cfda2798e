WITH lows AS (
    SELECT home_id, device_id,
           list_sort(list(power))[round((count(power) - 1) * 0.05)::BIGINT + 1] AS low
    FROM electricity
    WHERE home_id IS NOT NULL AND device_id IS NOT NULL
      AND "timestamp" IS NOT NULL AND isfinite(power) AND power >= 0
    GROUP BY home_id, device_id, "timestamp"::DATE
    HAVING count(*) >= 20
), standbys AS (
    SELECT home_id, list_sort(list(low))[round((count(low) - 1) * 0.5)::BIGINT + 1] AS standby
    FROM lows
    GROUP BY home_id, device_id
), homes AS (
    SELECT home_id, count(*) AS meters, round(sum(standby), 6) AS standby_power
    FROM standbys
    GROUP BY 1
)
SELECT *, (rank() OVER (ORDER BY standby_power) - 1) / count(*) OVER () AS share_of_homes_below
FROM homes
