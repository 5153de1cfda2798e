WITH reports AS (
    SELECT home_id, area, device_id, "timestamp" AS t, bool_and(contact) AS closed
    FROM contact_sensors
    WHERE home_id IS NOT NULL AND area IS NOT NULL AND device_id IS NOT NULL
      AND contact IS NOT NULL AND "timestamp" >= '2020-01-01'
    GROUP BY 1, 2, 3, 4
), openings AS (
    SELECT home_id, area, device_id, t AS opened_at,
           min(t) FILTER (closed) OVER (sensor ORDER BY t DESC) AS closed_at
    FROM reports
    WINDOW sensor AS (PARTITION BY home_id, area, device_id)
    QUALIFY NOT closed AND lag(closed, 1, true) OVER (sensor ORDER BY t)
)
SELECT *, (epoch_us(closed_at) - epoch_us(opened_at)) / 1e6 AS open_s,
       (SELECT min(temperature)
        FROM temperature_and_humidity c
        WHERE c.home_id = o.home_id AND c.area = o.area AND temperature BETWEEN -50 AND 100
          AND c."timestamp" BETWEEN opened_at AND coalesce(closed_at, 'infinity')
       ) AS lowest_temperature
FROM openings o
