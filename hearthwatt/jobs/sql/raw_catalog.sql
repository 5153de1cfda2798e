WITH contents(source_name, row_count, first_timestamp, last_timestamp) AS (
    SELECT 'air-quality', count(*), min("timestamp"), max("timestamp")
    FROM air_quality
    UNION ALL
    SELECT 'buttons', count(*), min("timestamp"), max("timestamp")
    FROM buttons
    UNION ALL
    SELECT 'contact-sensors', count(*), min("timestamp"), max("timestamp")
    FROM contact_sensors
    UNION ALL
    SELECT 'electricity', count(*), min("timestamp"), max("timestamp")
    FROM electricity
    UNION ALL
    SELECT 'habitat', NULL, NULL, NULL
    UNION ALL
    SELECT 'iot_device_uptime', count(*), min("timestamp"), max("timestamp")
    FROM iot_device_uptime
    UNION ALL
    SELECT 'motion-sensor', count(*), min("timestamp"), max("timestamp")
    FROM motion_sensor
    UNION ALL
    SELECT 'multi-presence', NULL, NULL, NULL
    UNION ALL
    SELECT 'presence', count(*), min("timestamp"), max("timestamp")
    FROM presence
    UNION ALL
    SELECT 'smart-bulbs', count(*), min("timestamp"), max("timestamp")
    FROM smart_bulbs
    UNION ALL
    SELECT 'temperature-and-humidity', count(*), min("timestamp"), max("timestamp")
    FROM temperature_and_humidity
    UNION ALL
    SELECT 'zigbee-devices', count(*), min("timestamp"), max("timestamp")
    FROM zigbee_devices
)
SELECT source_name, 'raw_' || replace(source_name, '-', '_') AS view_name,
       row_count IS NOT NULL AS available, row_count, first_timestamp, last_timestamp
FROM contents
