WITH radar AS (
    SELECT home_id, area, "timestamp" AS since, bool_or(occupied) AS occupied,
           least(lead("timestamp") OVER (PARTITION BY home_id, area ORDER BY "timestamp"),
                 "timestamp" + INTERVAL 60 MINUTE) AS upto
    FROM presence
    WHERE home_id IS NOT NULL AND area IS NOT NULL AND "timestamp" IS NOT NULL AND occupied IS NOT NULL
    GROUP BY 1, 2, 3
), held AS (
    SELECT home_id, area, device_id, "timestamp" AS t, greatest(max(power), 0) AS watts,
           least(lead("timestamp") OVER (PARTITION BY home_id, area, device_id ORDER BY "timestamp"),
                 "timestamp" + INTERVAL 15 MINUTE) AS e
    FROM electricity
    WHERE home_id IS NOT NULL AND area IS NOT NULL AND "timestamp" IS NOT NULL
      AND device_id IS NOT NULL AND isfinite(power)
    GROUP BY 1, 2, 3, 4
), met AS (
    SELECT h.*, occupied, epoch_us(least(e, upto)) - epoch_us(greatest(t, since)) AS micros
    FROM held h
    LEFT JOIN radar r ON r.home_id = h.home_id AND r.area = h.area AND since < e AND t < upto
), shares AS (
    SELECT home_id, area, watts, epoch_us(e) - epoch_us(t) AS whole,
           coalesce(sum(micros) FILTER (occupied), 0) AS someone,
           coalesce(sum(micros) FILTER (NOT occupied), 0) AS nobody
    FROM met
    GROUP BY home_id, area, device_id, t, e, watts
)
SELECT home_id, area,
       sum(watts * someone) / 3.6e12 AS occupied_kwh,
       sum(watts * nobody) / 3.6e12 AS vacant_kwh,
       sum(watts * (whole - someone - nobody)) / 3.6e12 AS unknown_kwh
FROM shares
GROUP BY 1, 2
