WITH levels AS (
    SELECT device_id, "timestamp" AS t, battery FROM temperature_and_humidity
    UNION ALL SELECT device_id, "timestamp", battery FROM motion_sensor
    UNION ALL SELECT device_id, "timestamp", battery FROM contact_sensors
    UNION ALL SELECT device_id, "timestamp", battery FROM buttons
), charges AS (
    SELECT device_id, t, max(battery) AS charge,
           max(battery) - lag(max(battery)) OVER (PARTITION BY device_id ORDER BY t) AS rise
    FROM levels
    WHERE device_id IS NOT NULL AND battery BETWEEN 0 AND 100 AND t >= '2020-01-01'
    GROUP BY 1, 2
), current_cell AS (
    SELECT *, max(t) FILTER (rise IS NULL OR rise >= 20) OVER (PARTITION BY device_id) AS cell_since
    FROM charges
    QUALIFY t >= cell_since
), fits AS (
    SELECT device_id, cell_since, count(*) AS readings, arg_max(charge, t) AS last_battery,
           CASE WHEN max(t) >= cell_since + INTERVAL 24 HOUR
                THEN -regr_slope(charge, (epoch_us(t) - epoch_us(cell_since)) / 8.64e10) END AS drain
    FROM current_cell
    GROUP BY 1, 2
)
SELECT device_id, cell_since, readings, last_battery,
       CASE WHEN abs(drain) < 1e-9 THEN 0 ELSE drain END AS drain_per_day,
       CASE WHEN drain_per_day > 0 THEN last_battery / drain_per_day END AS days_left
FROM fits
