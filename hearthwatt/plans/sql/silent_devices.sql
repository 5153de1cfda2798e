WITH messages(device_id, t, source) AS (
    SELECT device_id, "timestamp", 'air_quality' FROM air_quality
    UNION ALL SELECT device_id, "timestamp", 'buttons' FROM buttons
    UNION ALL SELECT device_id, "timestamp", 'contact_sensors' FROM contact_sensors
    UNION ALL SELECT device_id, "timestamp", 'electricity' FROM electricity
    UNION ALL SELECT device_id, "timestamp", 'iot_device_uptime' FROM iot_device_uptime
    UNION ALL SELECT device_id, "timestamp", 'motion_sensor' FROM motion_sensor
    UNION ALL SELECT device_id, "timestamp", 'presence' FROM presence
    UNION ALL SELECT device_id, "timestamp", 'smart_bulbs' FROM smart_bulbs
    UNION ALL SELECT device_id, "timestamp", 'temperature_and_humidity' FROM temperature_and_humidity
), heard AS (
    SELECT device_id, max(t) AS last_seen, first(source ORDER BY t DESC, source) AS last_table
    FROM messages WHERE t <= '2024-04-03' GROUP BY 1
), listed AS (
    SELECT device_id, max("timestamp") AS last_listed
    FROM zigbee_devices WHERE device_id IS NOT NULL GROUP BY 1
)
SELECT device_id, last_seen, last_table,
       (epoch_us(TIMESTAMP '2024-04-03') - epoch_us(last_seen)) / 3.6e9 AS silent_hours,
       last_listed
FROM listed LEFT JOIN heard USING (device_id)
WHERE last_seen IS NULL OR last_seen < '2024-04-02'
